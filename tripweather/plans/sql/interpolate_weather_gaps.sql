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
),
n AS (SELECT *, last_value(CASE WHEN temperature_2m_max IS NOT NULL THEN date END IGNORE NULLS) OVER before AS temperature_2m_max_ad,
  last_value(temperature_2m_max IGNORE NULLS) OVER before AS temperature_2m_max_av,
  first_value(CASE WHEN temperature_2m_max IS NOT NULL THEN date END IGNORE NULLS) OVER after AS temperature_2m_max_bd,
  first_value(temperature_2m_max IGNORE NULLS) OVER after AS temperature_2m_max_bv, last_value(CASE WHEN temperature_2m_min IS NOT NULL THEN date END IGNORE NULLS) OVER before AS temperature_2m_min_ad,
  last_value(temperature_2m_min IGNORE NULLS) OVER before AS temperature_2m_min_av,
  first_value(CASE WHEN temperature_2m_min IS NOT NULL THEN date END IGNORE NULLS) OVER after AS temperature_2m_min_bd,
  first_value(temperature_2m_min IGNORE NULLS) OVER after AS temperature_2m_min_bv, last_value(CASE WHEN temperature_2m_mean IS NOT NULL THEN date END IGNORE NULLS) OVER before AS temperature_2m_mean_ad,
  last_value(temperature_2m_mean IGNORE NULLS) OVER before AS temperature_2m_mean_av,
  first_value(CASE WHEN temperature_2m_mean IS NOT NULL THEN date END IGNORE NULLS) OVER after AS temperature_2m_mean_bd,
  first_value(temperature_2m_mean IGNORE NULLS) OVER after AS temperature_2m_mean_bv, last_value(CASE WHEN daylight_duration IS NOT NULL THEN date END IGNORE NULLS) OVER before AS daylight_duration_ad,
  last_value(daylight_duration IGNORE NULLS) OVER before AS daylight_duration_av,
  first_value(CASE WHEN daylight_duration IS NOT NULL THEN date END IGNORE NULLS) OVER after AS daylight_duration_bd,
  first_value(daylight_duration IGNORE NULLS) OVER after AS daylight_duration_bv, last_value(CASE WHEN sunshine_duration IS NOT NULL THEN date END IGNORE NULLS) OVER before AS sunshine_duration_ad,
  last_value(sunshine_duration IGNORE NULLS) OVER before AS sunshine_duration_av,
  first_value(CASE WHEN sunshine_duration IS NOT NULL THEN date END IGNORE NULLS) OVER after AS sunshine_duration_bd,
  first_value(sunshine_duration IGNORE NULLS) OVER after AS sunshine_duration_bv, last_value(CASE WHEN precipitation_sum IS NOT NULL THEN date END IGNORE NULLS) OVER before AS precipitation_sum_ad,
  last_value(precipitation_sum IGNORE NULLS) OVER before AS precipitation_sum_av,
  first_value(CASE WHEN precipitation_sum IS NOT NULL THEN date END IGNORE NULLS) OVER after AS precipitation_sum_bd,
  first_value(precipitation_sum IGNORE NULLS) OVER after AS precipitation_sum_bv, last_value(CASE WHEN precipitation_hours IS NOT NULL THEN date END IGNORE NULLS) OVER before AS precipitation_hours_ad,
  last_value(precipitation_hours IGNORE NULLS) OVER before AS precipitation_hours_av,
  first_value(CASE WHEN precipitation_hours IS NOT NULL THEN date END IGNORE NULLS) OVER after AS precipitation_hours_bd,
  first_value(precipitation_hours IGNORE NULLS) OVER after AS precipitation_hours_bv, last_value(CASE WHEN wind_speed_10m_max IS NOT NULL THEN date END IGNORE NULLS) OVER before AS wind_speed_10m_max_ad,
  last_value(wind_speed_10m_max IGNORE NULLS) OVER before AS wind_speed_10m_max_av,
  first_value(CASE WHEN wind_speed_10m_max IS NOT NULL THEN date END IGNORE NULLS) OVER after AS wind_speed_10m_max_bd,
  first_value(wind_speed_10m_max IGNORE NULLS) OVER after AS wind_speed_10m_max_bv, last_value(CASE WHEN wind_gusts_10m_max IS NOT NULL THEN date END IGNORE NULLS) OVER before AS wind_gusts_10m_max_ad,
  last_value(wind_gusts_10m_max IGNORE NULLS) OVER before AS wind_gusts_10m_max_av,
  first_value(CASE WHEN wind_gusts_10m_max IS NOT NULL THEN date END IGNORE NULLS) OVER after AS wind_gusts_10m_max_bd,
  first_value(wind_gusts_10m_max IGNORE NULLS) OVER after AS wind_gusts_10m_max_bv
      FROM dedup
      WINDOW before AS (PARTITION BY location_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             after AS (PARTITION BY location_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT location_id, date,
  CAST(coalesce(temperature_2m_max, CASE WHEN temperature_2m_max IS NULL AND temperature_2m_max_ad IS NOT NULL AND temperature_2m_max_bd IS NOT NULL
       THEN CAST(temperature_2m_max_av AS DOUBLE) + (CAST(temperature_2m_max_bv AS DOUBLE) - temperature_2m_max_av) * date_diff('day', temperature_2m_max_ad, date) / date_diff('day', temperature_2m_max_ad, temperature_2m_max_bd) END) AS FLOAT) AS temperature_2m_max,
  CAST(coalesce(temperature_2m_min, CASE WHEN temperature_2m_min IS NULL AND temperature_2m_min_ad IS NOT NULL AND temperature_2m_min_bd IS NOT NULL
       THEN CAST(temperature_2m_min_av AS DOUBLE) + (CAST(temperature_2m_min_bv AS DOUBLE) - temperature_2m_min_av) * date_diff('day', temperature_2m_min_ad, date) / date_diff('day', temperature_2m_min_ad, temperature_2m_min_bd) END) AS FLOAT) AS temperature_2m_min,
  CAST(coalesce(temperature_2m_mean, CASE WHEN temperature_2m_mean IS NULL AND temperature_2m_mean_ad IS NOT NULL AND temperature_2m_mean_bd IS NOT NULL
       THEN CAST(temperature_2m_mean_av AS DOUBLE) + (CAST(temperature_2m_mean_bv AS DOUBLE) - temperature_2m_mean_av) * date_diff('day', temperature_2m_mean_ad, date) / date_diff('day', temperature_2m_mean_ad, temperature_2m_mean_bd) END) AS FLOAT) AS temperature_2m_mean,
  CAST(coalesce(daylight_duration, CASE WHEN daylight_duration IS NULL AND daylight_duration_ad IS NOT NULL AND daylight_duration_bd IS NOT NULL
       THEN CAST(daylight_duration_av AS DOUBLE) + (CAST(daylight_duration_bv AS DOUBLE) - daylight_duration_av) * date_diff('day', daylight_duration_ad, date) / date_diff('day', daylight_duration_ad, daylight_duration_bd) END) AS FLOAT) AS daylight_duration,
  CAST(coalesce(sunshine_duration, CASE WHEN sunshine_duration IS NULL AND sunshine_duration_ad IS NOT NULL AND sunshine_duration_bd IS NOT NULL
       THEN CAST(sunshine_duration_av AS DOUBLE) + (CAST(sunshine_duration_bv AS DOUBLE) - sunshine_duration_av) * date_diff('day', sunshine_duration_ad, date) / date_diff('day', sunshine_duration_ad, sunshine_duration_bd) END) AS FLOAT) AS sunshine_duration,
  CAST(coalesce(precipitation_sum, CASE WHEN precipitation_sum IS NULL AND precipitation_sum_ad IS NOT NULL AND precipitation_sum_bd IS NOT NULL
       THEN CAST(precipitation_sum_av AS DOUBLE) + (CAST(precipitation_sum_bv AS DOUBLE) - precipitation_sum_av) * date_diff('day', precipitation_sum_ad, date) / date_diff('day', precipitation_sum_ad, precipitation_sum_bd) END) AS FLOAT) AS precipitation_sum,
  CAST(coalesce(precipitation_hours, CASE WHEN precipitation_hours IS NULL AND precipitation_hours_ad IS NOT NULL AND precipitation_hours_bd IS NOT NULL
       THEN CAST(precipitation_hours_av AS DOUBLE) + (CAST(precipitation_hours_bv AS DOUBLE) - precipitation_hours_av) * date_diff('day', precipitation_hours_ad, date) / date_diff('day', precipitation_hours_ad, precipitation_hours_bd) END) AS FLOAT) AS precipitation_hours,
  CAST(coalesce(wind_speed_10m_max, CASE WHEN wind_speed_10m_max IS NULL AND wind_speed_10m_max_ad IS NOT NULL AND wind_speed_10m_max_bd IS NOT NULL
       THEN CAST(wind_speed_10m_max_av AS DOUBLE) + (CAST(wind_speed_10m_max_bv AS DOUBLE) - wind_speed_10m_max_av) * date_diff('day', wind_speed_10m_max_ad, date) / date_diff('day', wind_speed_10m_max_ad, wind_speed_10m_max_bd) END) AS FLOAT) AS wind_speed_10m_max,
  CAST(coalesce(wind_gusts_10m_max, CASE WHEN wind_gusts_10m_max IS NULL AND wind_gusts_10m_max_ad IS NOT NULL AND wind_gusts_10m_max_bd IS NOT NULL
       THEN CAST(wind_gusts_10m_max_av AS DOUBLE) + (CAST(wind_gusts_10m_max_bv AS DOUBLE) - wind_gusts_10m_max_av) * date_diff('day', wind_gusts_10m_max_ad, date) / date_diff('day', wind_gusts_10m_max_ad, wind_gusts_10m_max_bd) END) AS FLOAT) AS wind_gusts_10m_max,
  CAST((CASE WHEN temperature_2m_max IS NULL AND temperature_2m_max_ad IS NOT NULL AND temperature_2m_max_bd IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN temperature_2m_min IS NULL AND temperature_2m_min_ad IS NOT NULL AND temperature_2m_min_bd IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN temperature_2m_mean IS NULL AND temperature_2m_mean_ad IS NOT NULL AND temperature_2m_mean_bd IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN daylight_duration IS NULL AND daylight_duration_ad IS NOT NULL AND daylight_duration_bd IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN sunshine_duration IS NULL AND sunshine_duration_ad IS NOT NULL AND sunshine_duration_bd IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN precipitation_sum IS NULL AND precipitation_sum_ad IS NOT NULL AND precipitation_sum_bd IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN precipitation_hours IS NULL AND precipitation_hours_ad IS NOT NULL AND precipitation_hours_bd IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wind_speed_10m_max IS NULL AND wind_speed_10m_max_ad IS NOT NULL AND wind_speed_10m_max_bd IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN wind_gusts_10m_max IS NULL AND wind_gusts_10m_max_ad IS NOT NULL AND wind_gusts_10m_max_bd IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER) AS filled
FROM n
