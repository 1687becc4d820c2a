WITH own AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         hour(tpep_pickup_datetime) AS hr
  FROM trip_records
  WHERE strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1)
), daily AS (SELECT pickup_date, count(*) AS trip_count FROM own GROUP BY pickup_date)
SELECT pickup_date AS date, trip_count FROM daily
WHERE pickup_date NOT IN (SELECT date FROM weather_store WHERE location_id = 'L000-00000')
