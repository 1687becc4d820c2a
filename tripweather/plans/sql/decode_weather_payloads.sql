WITH axis AS (
  SELECT *, CASE WHEN time_end > time_start AND interval_seconds > 0
                 THEN (time_end - time_start - 1) // interval_seconds + 1 ELSE 0 END AS steps
  FROM weather_payloads
),
usable AS (
  SELECT * FROM axis WHERE steps > 0
  AND (temperature_2m_max IS NULL OR len(temperature_2m_max) = steps)
  AND (temperature_2m_min IS NULL OR len(temperature_2m_min) = steps)
  AND (temperature_2m_mean IS NULL OR len(temperature_2m_mean) = steps)
  AND (daylight_duration IS NULL OR len(daylight_duration) = steps)
  AND (sunshine_duration IS NULL OR len(sunshine_duration) = steps)
  AND (precipitation_sum IS NULL OR len(precipitation_sum) = steps)
  AND (precipitation_hours IS NULL OR len(precipitation_hours) = steps)
  AND (wind_speed_10m_max IS NULL OR len(wind_speed_10m_max) = steps)
  AND (wind_gusts_10m_max IS NULL OR len(wind_gusts_10m_max) = steps)
),
decoded AS (
  SELECT payload_id, location_id, fetched_at,
         CAST(to_timestamp(time_start + k * interval_seconds + utc_offset_seconds) AT TIME ZONE 'UTC' AS DATE) AS date,
  CASE WHEN isnan(temperature_2m_max[k + 1]) THEN NULL ELSE temperature_2m_max[k + 1] END AS temperature_2m_max,
  CASE WHEN isnan(temperature_2m_min[k + 1]) THEN NULL ELSE temperature_2m_min[k + 1] END AS temperature_2m_min,
  CASE WHEN isnan(temperature_2m_mean[k + 1]) THEN NULL ELSE temperature_2m_mean[k + 1] END AS temperature_2m_mean,
  CASE WHEN isnan(daylight_duration[k + 1]) THEN NULL ELSE daylight_duration[k + 1] END AS daylight_duration,
  CASE WHEN isnan(sunshine_duration[k + 1]) THEN NULL ELSE sunshine_duration[k + 1] END AS sunshine_duration,
  CASE WHEN isnan(precipitation_sum[k + 1]) THEN NULL ELSE precipitation_sum[k + 1] END AS precipitation_sum,
  CASE WHEN isnan(precipitation_hours[k + 1]) THEN NULL ELSE precipitation_hours[k + 1] END AS precipitation_hours,
  CASE WHEN isnan(wind_speed_10m_max[k + 1]) THEN NULL ELSE wind_speed_10m_max[k + 1] END AS wind_speed_10m_max,
  CASE WHEN isnan(wind_gusts_10m_max[k + 1]) THEN NULL ELSE wind_gusts_10m_max[k + 1] END AS wind_gusts_10m_max
  FROM usable, range(steps) AS r(k)
)
SELECT payload_id, location_id, fetched_at, date, temperature_2m_max, temperature_2m_min, temperature_2m_mean, daylight_duration, sunshine_duration, precipitation_sum, precipitation_hours, wind_speed_10m_max, wind_gusts_10m_max FROM decoded
