-- The 2024-03-02 snapshot with the whole feed applied; the last change per user wins.
WITH base AS (SELECT DISTINCT user_id, login, gravatar_id, avatar_url, url FROM user_snapshots
              WHERE taken_at = TIMESTAMPTZ '2024-03-02 00:00:00+00' AND user_id IS NOT NULL),
feed AS (
  SELECT 1 AS src, log_id, user_id, login, gravatar_id, avatar_url, url, state, log_timestamp FROM user_log_after
  UNION ALL
  SELECT 0, log_id, user_id, login, gravatar_id, avatar_url, url, state, log_timestamp FROM user_log_before
  WHERE state = 'DELETE'),
allrows AS (
  SELECT 0 AS phase, NULL::TIMESTAMPTZ AS ts, 0 AS src, 0::BIGINT AS log_id, user_id, login, gravatar_id,
         avatar_url, url, 'BASE' AS state FROM base
  UNION ALL
  SELECT 1, log_timestamp, src, log_id, user_id, login, gravatar_id, avatar_url, url, state FROM feed
  WHERE state IN ('INSERT', 'UPDATE', 'DELETE')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY phase DESC, ts DESC, src DESC, log_id DESC) AS rn
  FROM allrows)
SELECT user_id, login, gravatar_id, avatar_url, url FROM ranked WHERE rn = 1 AND state <> 'DELETE'
