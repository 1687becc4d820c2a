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
), dedup AS (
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
),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, date ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM decoded) WHERE rn = 1),
j AS (SELECT coalesce(s.location_id, p.location_id) AS location_id, coalesce(s.date, p.date) AS date,
             s.loaded_at AS t, p.fetched_at AS u, s.temperature_2m_max AS s_temperature_2m_max, p.temperature_2m_max AS p_temperature_2m_max, s.temperature_2m_min AS s_temperature_2m_min, p.temperature_2m_min AS p_temperature_2m_min, s.temperature_2m_mean AS s_temperature_2m_mean, p.temperature_2m_mean AS p_temperature_2m_mean, s.daylight_duration AS s_daylight_duration, p.daylight_duration AS p_daylight_duration, s.sunshine_duration AS s_sunshine_duration, p.sunshine_duration AS p_sunshine_duration, s.precipitation_sum AS s_precipitation_sum, p.precipitation_sum AS p_precipitation_sum, s.precipitation_hours AS s_precipitation_hours, p.precipitation_hours AS p_precipitation_hours, s.wind_speed_10m_max AS s_wind_speed_10m_max, p.wind_speed_10m_max AS p_wind_speed_10m_max, s.wind_gusts_10m_max AS s_wind_gusts_10m_max, p.wind_gusts_10m_max AS p_wind_gusts_10m_max
      FROM dedup s FULL JOIN latest p ON s.location_id = p.location_id AND s.date = p.date)
SELECT location_id, date,
  CASE WHEN u IS NOT NULL AND (t IS NULL OR u >= t) THEN u ELSE t END AS updated_at,
  CASE WHEN u IS NOT NULL AND (t IS NULL OR u >= t) THEN 'payload' ELSE 'store' END AS source, CASE WHEN u IS NOT NULL AND (t IS NULL OR u >= t) THEN p_temperature_2m_max ELSE s_temperature_2m_max END AS temperature_2m_max, CASE WHEN u IS NOT NULL AND (t IS NULL OR u >= t) THEN p_temperature_2m_min ELSE s_temperature_2m_min END AS temperature_2m_min, CASE WHEN u IS NOT NULL AND (t IS NULL OR u >= t) THEN p_temperature_2m_mean ELSE s_temperature_2m_mean END AS temperature_2m_mean, CASE WHEN u IS NOT NULL AND (t IS NULL OR u >= t) THEN p_daylight_duration ELSE s_daylight_duration END AS daylight_duration, CASE WHEN u IS NOT NULL AND (t IS NULL OR u >= t) THEN p_sunshine_duration ELSE s_sunshine_duration END AS sunshine_duration, CASE WHEN u IS NOT NULL AND (t IS NULL OR u >= t) THEN p_precipitation_sum ELSE s_precipitation_sum END AS precipitation_sum, CASE WHEN u IS NOT NULL AND (t IS NULL OR u >= t) THEN p_precipitation_hours ELSE s_precipitation_hours END AS precipitation_hours, CASE WHEN u IS NOT NULL AND (t IS NULL OR u >= t) THEN p_wind_speed_10m_max ELSE s_wind_speed_10m_max END AS wind_speed_10m_max, CASE WHEN u IS NOT NULL AND (t IS NULL OR u >= t) THEN p_wind_gusts_10m_max ELSE s_wind_gusts_10m_max END AS wind_gusts_10m_max FROM j
