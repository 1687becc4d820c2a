SELECT location_id, date, loaded_at, CAST(CASE WHEN temperature_2m_max IS NULL OR isnan(temperature_2m_max) THEN -1.0 ELSE temperature_2m_max END AS FLOAT) AS temperature_2m_max, CAST(CASE WHEN temperature_2m_min IS NULL OR isnan(temperature_2m_min) THEN -1.0 ELSE temperature_2m_min END AS FLOAT) AS temperature_2m_min, CAST(CASE WHEN temperature_2m_mean IS NULL OR isnan(temperature_2m_mean) THEN -1.0 ELSE temperature_2m_mean END AS FLOAT) AS temperature_2m_mean, CAST(CASE WHEN daylight_duration IS NULL OR isnan(daylight_duration) THEN -1.0 ELSE daylight_duration END AS FLOAT) AS daylight_duration, CAST(CASE WHEN sunshine_duration IS NULL OR isnan(sunshine_duration) THEN -1.0 ELSE sunshine_duration END AS FLOAT) AS sunshine_duration, CAST(CASE WHEN precipitation_sum IS NULL OR isnan(precipitation_sum) THEN -1.0 ELSE precipitation_sum END AS FLOAT) AS precipitation_sum, CAST(CASE WHEN precipitation_hours IS NULL OR isnan(precipitation_hours) THEN -1.0 ELSE precipitation_hours END AS FLOAT) AS precipitation_hours, CAST(CASE WHEN wind_speed_10m_max IS NULL OR isnan(wind_speed_10m_max) THEN -1.0 ELSE wind_speed_10m_max END AS FLOAT) AS wind_speed_10m_max, CAST(CASE WHEN wind_gusts_10m_max IS NULL OR isnan(wind_gusts_10m_max) THEN -1.0 ELSE wind_gusts_10m_max END AS FLOAT) AS wind_gusts_10m_max FROM weather_store
