SELECT payload_id, min(payload_id) OVER w AS kept_payload_id, count(*) OVER w AS copies
FROM weather_payloads
WINDOW w AS (PARTITION BY location_id, time_start, time_end, interval_seconds, utc_offset_seconds, temperature_2m_max, temperature_2m_min, temperature_2m_mean, daylight_duration, sunshine_duration, precipitation_sum, precipitation_hours, wind_speed_10m_max, wind_gusts_10m_max)
QUALIFY count(*) OVER w >= 2
