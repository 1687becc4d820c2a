SELECT source_file, tpep_pickup_datetime, PULocationID, DOLocationID, total_amount,
  CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup'
       WHEN strftime(tpep_pickup_datetime, '%Y-%m') < regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) THEN 'before_month'
       ELSE 'after_month' END AS reason
FROM trip_records
WHERE tpep_pickup_datetime IS NULL OR strftime(tpep_pickup_datetime, '%Y-%m') <> regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1)
