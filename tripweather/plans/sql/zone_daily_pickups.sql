WITH own AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         hour(tpep_pickup_datetime) AS hr
  FROM trip_records
  WHERE strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1)
),
z AS (SELECT pickup_date, PULocationID AS pickup_zone, count(*) AS trips FROM own GROUP BY 1, 2)
SELECT pickup_date, pickup_zone, trips, trips / sum(trips) OVER (PARTITION BY pickup_date) AS share FROM z
