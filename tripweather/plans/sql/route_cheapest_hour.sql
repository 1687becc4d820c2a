WITH day_trips AS (
  SELECT * FROM trip_records
  WHERE regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) = '2024-03'
    AND CAST(tpep_pickup_datetime AS DATE) = DATE '2024-03-15'
)
SELECT hour, avg_amount, format('{:,.2f}', avg_amount) AS average_fare
FROM (SELECT printf('%02d:00', hour(tpep_pickup_datetime)) AS hour, CAST(SUM(CAST(round(total_amount * 100) AS HUGEINT)) AS DOUBLE) / (100.0 * COUNT(total_amount)) AS avg_amount
      FROM day_trips WHERE PULocationID = 161 AND DOLocationID = 264 GROUP BY 1)
WHERE avg_amount IS NOT NULL ORDER BY avg_amount, hour LIMIT 1
