WITH own AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         hour(tpep_pickup_datetime) AS hr
  FROM trip_records
  WHERE strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1)
), daily AS (SELECT pickup_date, count(*) AS trip_count FROM own GROUP BY pickup_date)
SELECT w.date, d.trip_count, w.temperature_2m_max, w.temperature_2m_min, w.temperature_2m_mean, w.daylight_duration, w.sunshine_duration, w.precipitation_sum, w.precipitation_hours, w.wind_speed_10m_max, w.wind_gusts_10m_max
FROM weather_store w LEFT JOIN daily d ON d.pickup_date = w.date
WHERE w.location_id = 'L000-00000' AND w.date >= DATE '2024-03-01' AND w.date < DATE '2024-04-01'
ORDER BY w.date
