WITH own AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         hour(tpep_pickup_datetime) AS hr
  FROM trip_records
  WHERE strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1)
), daily AS (SELECT pickup_date, count(*) AS trip_count FROM own GROUP BY pickup_date),
cal AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) AS t(d)),
j AS (SELECT cal.date, coalesce(daily.trip_count, 0) AS trip_count FROM cal LEFT JOIN daily ON daily.pickup_date = cal.date)
SELECT date, trip_count, avg(trip_count) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7d FROM j
