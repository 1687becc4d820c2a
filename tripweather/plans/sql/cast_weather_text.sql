WITH typed AS (
SELECT file_name, line_no, location_id,
  CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?')
       THEN CAST(try_strptime(substr(regexp_replace(date, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END AS date,
  CASE WHEN regexp_full_match(regexp_replace(temperature_2m_max, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(temperature_2m_max, '^\s+|\s+$', '', 'g') AS FLOAT) END AS temperature_2m_max,
  CASE WHEN regexp_full_match(regexp_replace(temperature_2m_min, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(temperature_2m_min, '^\s+|\s+$', '', 'g') AS FLOAT) END AS temperature_2m_min,
  CASE WHEN regexp_full_match(regexp_replace(temperature_2m_mean, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(temperature_2m_mean, '^\s+|\s+$', '', 'g') AS FLOAT) END AS temperature_2m_mean,
  CASE WHEN regexp_full_match(regexp_replace(daylight_duration, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(daylight_duration, '^\s+|\s+$', '', 'g') AS FLOAT) END AS daylight_duration,
  CASE WHEN regexp_full_match(regexp_replace(sunshine_duration, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(sunshine_duration, '^\s+|\s+$', '', 'g') AS FLOAT) END AS sunshine_duration,
  CASE WHEN regexp_full_match(regexp_replace(precipitation_sum, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(precipitation_sum, '^\s+|\s+$', '', 'g') AS FLOAT) END AS precipitation_sum,
  CASE WHEN regexp_full_match(regexp_replace(precipitation_hours, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(precipitation_hours, '^\s+|\s+$', '', 'g') AS FLOAT) END AS precipitation_hours,
  CASE WHEN regexp_full_match(regexp_replace(wind_speed_10m_max, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(wind_speed_10m_max, '^\s+|\s+$', '', 'g') AS FLOAT) END AS wind_speed_10m_max,
  CASE WHEN regexp_full_match(regexp_replace(wind_gusts_10m_max, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(wind_gusts_10m_max, '^\s+|\s+$', '', 'g') AS FLOAT) END AS wind_gusts_10m_max
FROM weather_text
)
SELECT * FROM typed
