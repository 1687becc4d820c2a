SELECT source_file, count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_records t2 WHERE t2.source_file IS NOT DISTINCT FROM t.source_file)) AS repeat_rows,
  count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS no_pickup,
  count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND strftime(tpep_pickup_datetime, '%Y-%m') <> regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1)) AS outside_month,
  count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
  count(*) FILTER (WHERE total_amount < 0) AS negative_total,
  count(*) FILTER (WHERE total_amount IS NULL) AS null_total,
  count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
  count(*) FILTER (WHERE passenger_count IS NULL) AS missing_passengers
FROM trip_records t GROUP BY source_file
