WITH o AS (
  SELECT request_id, received_at,
         lag(request_id) OVER w AS previous_request_id, lag(received_at) OVER w AS prev_at
  FROM trip_requests
  WINDOW w AS (PARTITION BY date, puid, doid, max_distance ORDER BY received_at, request_id)),
m AS (SELECT *, prev_at IS NOT NULL AND epoch_us(received_at) - epoch_us(prev_at) <= 60000000 AS is_retry FROM o),
g AS (SELECT *, sum(CASE WHEN is_retry THEN 0 ELSE 1 END) OVER (PARTITION BY grp_key ORDER BY received_at, request_id) AS run
      FROM (SELECT m.*, t.date, t.puid, t.doid, t.max_distance, (t.date, t.puid, t.doid, t.max_distance) AS grp_key FROM m JOIN trip_requests t USING (request_id)))
SELECT request_id, previous_request_id,
  first_value(request_id) OVER (PARTITION BY grp_key, run ORDER BY received_at, request_id) AS original_request_id,
  CAST(floor((epoch_us(received_at) - epoch_us(prev_at)) / 1000000) AS BIGINT) AS seconds_after
FROM g QUALIFY is_retry
