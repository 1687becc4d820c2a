WITH r AS (
  SELECT *, NULLIF(date, '') AS d, NULLIF(puid, '') AS p, NULLIF(doid, '') AS q, NULLIF(max_distance, '') AS c
  FROM trip_requests
),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(d, '[0-9]{8}') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE) END AS day,
    CASE WHEN regexp_full_match(trim(p), '[+-]?[0-9]+') THEN TRY_CAST(trim(p) AS INTEGER) END AS pz,
    CASE WHEN regexp_full_match(trim(q), '[+-]?[0-9]+') THEN TRY_CAST(trim(q) AS INTEGER) END AS qz,
    CASE WHEN regexp_full_match(trim(c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(c) AS DOUBLE)) THEN TRY_CAST(trim(c) AS DOUBLE) END AS cap
  FROM r
),
s AS (
  SELECT *, CASE
    WHEN d IS NULL THEN 'missing_date'
    WHEN day IS NULL THEN 'bad_date'
    WHEN day < DATE '2009-01-01' OR day > DATE '2024-05-31' THEN 'date_out_of_range'
    WHEN (p IS NULL) <> (q IS NULL) THEN 'incomplete_route'
    WHEN p IS NOT NULL AND (pz IS NULL OR qz IS NULL) THEN 'bad_zone'
    WHEN p IS NOT NULL AND (pz < 1 OR pz > 265 OR qz < 1 OR qz > 265) THEN 'zone_out_of_range'
    WHEN p IS NOT NULL AND c IS NOT NULL AND cap IS NULL THEN 'bad_distance'
    ELSE 'ok' END AS status
  FROM v
),
res AS (SELECT DISTINCT substr(lower(table_name), 17, 4) || '-' || substr(lower(table_name), 21, 2) AS source_month
        FROM catalog_tables WHERE table_schema = 'public' AND table_type = 'BASE TABLE'
          AND regexp_full_match(lower(table_name), 'yellow_tripdata_[0-9]{4}(0[1-9]|1[0-2])')),
files AS (SELECT DISTINCT regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) AS source_month FROM trip_records)
SELECT strftime(day, '%Y-%m') AS source_month, count(*) AS requests,
  bool_or(strftime(day, '%Y-%m') IN (SELECT source_month FROM res)) AS resident,
  bool_or(strftime(day, '%Y-%m') IN (SELECT source_month FROM files)) AS has_file
FROM s WHERE status = 'ok' GROUP BY 1
