WITH axis AS (
  SELECT *, CASE WHEN time_end > time_start AND interval_seconds > 0
                 THEN (time_end - time_start - 1) // interval_seconds + 1 ELSE 0 END AS steps
  FROM weather_payloads),
bad AS (SELECT payload_id, location_id, steps,
  list_filter([CASE WHEN temperature_2m_max IS NOT NULL AND len(temperature_2m_max) <> steps THEN 'temperature_2m_max' END, CASE WHEN temperature_2m_min IS NOT NULL AND len(temperature_2m_min) <> steps THEN 'temperature_2m_min' END, CASE WHEN temperature_2m_mean IS NOT NULL AND len(temperature_2m_mean) <> steps THEN 'temperature_2m_mean' END, CASE WHEN daylight_duration IS NOT NULL AND len(daylight_duration) <> steps THEN 'daylight_duration' END, CASE WHEN sunshine_duration IS NOT NULL AND len(sunshine_duration) <> steps THEN 'sunshine_duration' END, CASE WHEN precipitation_sum IS NOT NULL AND len(precipitation_sum) <> steps THEN 'precipitation_sum' END, CASE WHEN precipitation_hours IS NOT NULL AND len(precipitation_hours) <> steps THEN 'precipitation_hours' END, CASE WHEN wind_speed_10m_max IS NOT NULL AND len(wind_speed_10m_max) <> steps THEN 'wind_speed_10m_max' END, CASE WHEN wind_gusts_10m_max IS NOT NULL AND len(wind_gusts_10m_max) <> steps THEN 'wind_gusts_10m_max' END], lambda x: x IS NOT NULL) AS bad_measures
  FROM axis)
SELECT payload_id, location_id, steps, CASE WHEN steps = 0 THEN 'empty_axis' ELSE 'length_mismatch' END AS reason, bad_measures
FROM bad WHERE steps = 0 OR len(bad_measures) > 0
