WITH dedup AS (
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
)
SELECT location_id, strftime(date, '%Y-%m') AS month, count(*) AS days, avg(temperature_2m_mean) AS mean_temperature,
  max(temperature_2m_max) AS max_temperature, sum(CAST(precipitation_sum AS DOUBLE)) AS precipitation_total,
  count(*) FILTER (WHERE precipitation_sum > 0) AS wet_days
FROM dedup GROUP BY 1, 2
