WITH own AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         hour(tpep_pickup_datetime) AS hr
  FROM trip_records
  WHERE strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1)
),
r AS (SELECT pickup_date, PULocationID AS pickup_zone, DOLocationID AS dropoff_zone, count(*) AS trips FROM own GROUP BY 1, 2, 3)
SELECT pickup_date, CAST(rank AS INTEGER) AS rank, pickup_zone, dropoff_zone, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_date ORDER BY trips DESC, pickup_zone, dropoff_zone) AS rank FROM r)
WHERE rank <= 10
