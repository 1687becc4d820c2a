WITH own AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         hour(tpep_pickup_datetime) AS hr
  FROM trip_records
  WHERE strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1)
),
m AS (SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) AS source_month, count(*) AS trips FROM own GROUP BY 1)
SELECT a.source_month, a.trips, b.trips AS previous_trips, a.trips / b.trips - 1 AS change
FROM m a LEFT JOIN m b ON strftime(CAST(a.source_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') = b.source_month
