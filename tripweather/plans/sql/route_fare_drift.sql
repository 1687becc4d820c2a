WITH own AS (
  SELECT *, hour(tpep_pickup_datetime) AS hr,
         regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) AS source_month
  FROM trip_records
  WHERE strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1)
),
per AS (
  SELECT source_month, PULocationID AS pickup_zone, DOLocationID AS dropoff_zone, CAST(hr AS INTEGER) AS hour,
         count(*) AS trips,
         CAST(SUM(CAST(round(total_amount * 100) AS HUGEINT)) AS DOUBLE) / (100.0 * COUNT(total_amount)) AS avg_amount
  FROM own GROUP BY 1, 2, 3, 4
)
SELECT a.source_month, a.pickup_zone, a.dropoff_zone, a.hour, a.trips, a.avg_amount,
       b.avg_amount AS previous_avg, a.avg_amount - b.avg_amount AS change
FROM per a LEFT JOIN per b
  ON b.source_month = strftime(CAST(a.source_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
 AND b.pickup_zone = a.pickup_zone AND b.dropoff_zone = a.dropoff_zone AND b.hour = a.hour
