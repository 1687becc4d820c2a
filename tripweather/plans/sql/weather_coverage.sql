SELECT location_id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS stored_days,
  CAST(date_diff('day', min(date), max(date)) + 1 - count(DISTINCT date) AS BIGINT) AS missing_days, count(*) AS rows
FROM weather_store GROUP BY location_id
