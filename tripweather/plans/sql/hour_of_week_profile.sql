WITH own AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         hour(tpep_pickup_datetime) AS hr
  FROM trip_records
  WHERE strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1)
),
cal AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) AS t(d)),
days AS (SELECT isodow(date) AS day_of_week, count(*) AS days FROM cal GROUP BY 1),
grid AS (SELECT day_of_week, days, h AS hour FROM days, range(24) AS t(h)),
c AS (SELECT isodow(pickup_date) AS day_of_week, hr AS hour, count(*) AS n FROM own
      WHERE pickup_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' GROUP BY 1, 2)
SELECT CAST(g.day_of_week AS INTEGER) AS day_of_week, CAST(g.hour AS INTEGER) AS hour, g.days,
       coalesce(c.n, 0) / g.days AS mean_trips
FROM grid g LEFT JOIN c ON c.day_of_week = g.day_of_week AND c.hour = g.hour
