WITH own AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         hour(tpep_pickup_datetime) AS hr
  FROM trip_records
  WHERE strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1)
),
h AS (SELECT pickup_date, CAST(hr AS INTEGER) AS hour, count(*) AS trip_count FROM own GROUP BY 1, 2)
SELECT pickup_date, hour, trip_count, day_total FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_date ORDER BY trip_count DESC, hour) AS rn,
         sum(trip_count) OVER (PARTITION BY pickup_date) AS day_total FROM h) WHERE rn = 1
