WITH own AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         hour(tpep_pickup_datetime) AS hr
  FROM trip_records
  WHERE strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1)
), daily AS (SELECT pickup_date, count(*) AS trip_count FROM own GROUP BY pickup_date), dedup AS (
  SELECT location_id, date, max(loaded_at) AS loaded_at, count(*) AS rows,
  max(temperature_2m_max) FILTER (WHERE loaded_at = latest) AS temperature_2m_max,
  max(temperature_2m_min) FILTER (WHERE loaded_at = latest) AS temperature_2m_min,
  max(temperature_2m_mean) FILTER (WHERE loaded_at = latest) AS temperature_2m_mean,
  max(daylight_duration) FILTER (WHERE loaded_at = latest) AS daylight_duration,
  max(sunshine_duration) FILTER (WHERE loaded_at = latest) AS sunshine_duration,
  max(precipitation_sum) FILTER (WHERE loaded_at = latest) AS precipitation_sum,
  max(precipitation_hours) FILTER (WHERE loaded_at = latest) AS precipitation_hours,
  max(wind_speed_10m_max) FILTER (WHERE loaded_at = latest) AS wind_speed_10m_max,
  max(wind_gusts_10m_max) FILTER (WHERE loaded_at = latest) AS wind_gusts_10m_max
  FROM (SELECT *, max(loaded_at) OVER (PARTITION BY location_id, date) AS latest FROM weather_store)
  GROUP BY location_id, date
), days AS (
  SELECT d.pickup_date AS date, d.trip_count, w.* EXCLUDE (location_id, date, loaded_at, rows)
  FROM daily d JOIN dedup w ON w.date = d.pickup_date AND w.location_id = 'L000-00000'
)
SELECT CAST(isodow(date) AS INTEGER) AS day_of_week,
  count(*) FILTER (WHERE precipitation_sum > 0) AS wet_days, count(*) FILTER (WHERE NOT precipitation_sum > 0) AS dry_days,
  avg(trip_count) FILTER (WHERE precipitation_sum > 0) AS mean_trips_wet,
  avg(trip_count) FILTER (WHERE NOT precipitation_sum > 0) AS mean_trips_dry
FROM days WHERE precipitation_sum IS NOT NULL GROUP BY 1
