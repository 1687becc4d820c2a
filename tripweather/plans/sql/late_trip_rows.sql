WITH own AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         hour(tpep_pickup_datetime) AS hr
  FROM trip_records
  WHERE strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1)
), daily AS (SELECT pickup_date, count(*) AS trip_count FROM own GROUP BY pickup_date)
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, source_file, count(*) AS rows,
       CAST(max(CASE WHEN d.pickup_date IS NULL THEN 0 ELSE 1 END) AS INTEGER) AS counted_days
FROM trip_records t LEFT JOIN daily d ON d.pickup_date = CAST(t.tpep_pickup_datetime AS DATE)
WHERE tpep_pickup_datetime < CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) || '-01' AS DATE)
GROUP BY 1, 2
