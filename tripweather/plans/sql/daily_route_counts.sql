WITH own AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         hour(tpep_pickup_datetime) AS hr
  FROM trip_records
  WHERE strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1)
)
SELECT pickup_date, PULocationID AS pickup_zone, DOLocationID AS dropoff_zone, count(*) AS trips,
       count(total_amount) AS trips_with_amount
FROM own GROUP BY 1, 2, 3
