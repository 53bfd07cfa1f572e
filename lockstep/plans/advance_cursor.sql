-- The cursor after one poll from (2024-03-04 00:00:00.000 UTC, 0).
WITH poll AS (
  SELECT log_id, log_timestamp FROM user_log_after
  WHERE log_timestamp > TIMESTAMPTZ '2024-03-04 00:00:00+00'
     OR (log_timestamp = TIMESTAMPTZ '2024-03-04 00:00:00+00' AND log_id > 0)),
top AS (SELECT max(log_timestamp) AS ts FROM poll)
SELECT coalesce(top.ts, TIMESTAMPTZ '2024-03-04 00:00:00+00') AS cursor_ts,
       coalesce((SELECT max(log_id) FROM poll WHERE log_timestamp = top.ts), 0) AS cursor_id
FROM top
