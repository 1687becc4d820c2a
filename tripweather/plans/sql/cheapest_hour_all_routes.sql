WITH own AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         hour(tpep_pickup_datetime) AS hr
  FROM trip_records
  WHERE strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1)
),
h AS (SELECT pickup_date, PULocationID AS pickup_zone, DOLocationID AS dropoff_zone, CAST(hr AS INTEGER) AS hour,
             count(*) AS trips, CAST(SUM(CAST(round(total_amount * 100) AS HUGEINT)) AS DOUBLE) / (100.0 * COUNT(total_amount)) AS avg_amount FROM own GROUP BY 1, 2, 3, 4)
SELECT pickup_date, pickup_zone, dropoff_zone, hour, avg_amount, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_date, pickup_zone, dropoff_zone ORDER BY avg_amount, hour) AS rn
  FROM h WHERE avg_amount IS NOT NULL) WHERE rn = 1
