WITH own AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         hour(tpep_pickup_datetime) AS hr
  FROM trip_records
  WHERE strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1)
)
SELECT pickup_date, count(*) AS trips, count(total_amount) AS paid_trips, sum(total_amount) AS amount_total,
       avg(total_amount) AS amount_mean, min(total_amount) AS amount_min, max(total_amount) AS amount_max,
       count(*) FILTER (WHERE total_amount < 0) AS refunds
FROM own GROUP BY 1
