WITH own AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         hour(tpep_pickup_datetime) AS hr
  FROM trip_records
  WHERE strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1)
)
SELECT CAST(hr AS INTEGER) AS hour, count(*) AS trips, sum(trip_distance) AS miles, sum(total_amount) AS amount,
       sum(total_amount) / sum(trip_distance) AS per_mile
FROM own WHERE trip_distance > 0 AND total_amount IS NOT NULL GROUP BY 1
