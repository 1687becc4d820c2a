SELECT location_id, date, sum(n) AS rows, count(*) AS versions, min(lo) AS first_loaded, max(hi) AS last_loaded
FROM (SELECT location_id, date, temperature_2m_max, temperature_2m_min, temperature_2m_mean, daylight_duration, sunshine_duration, precipitation_sum, precipitation_hours, wind_speed_10m_max, wind_gusts_10m_max, count(*) AS n, min(loaded_at) AS lo, max(loaded_at) AS hi
      FROM weather_store GROUP BY ALL)
GROUP BY location_id, date HAVING count(*) > 1
