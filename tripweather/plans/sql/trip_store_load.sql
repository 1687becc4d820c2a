SELECT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) AS source_month,
  tpep_pickup_datetime AS pickup_ts, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
  CAST(PULocationID AS INTEGER) AS pickup_zone, CAST(DOLocationID AS INTEGER) AS dropoff_zone, trip_distance, total_amount
FROM trip_records
