WITH day_trips AS (
  SELECT * FROM trip_records
  WHERE regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) = '2024-03'
    AND CAST(tpep_pickup_datetime AS DATE) = DATE '2024-03-15'
)
SELECT printf('%02d:00', hour(tpep_pickup_datetime)) AS hour, count(*) AS count
FROM day_trips GROUP BY 1 ORDER BY 1
