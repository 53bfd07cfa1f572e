-- One entry per user and non-null field of the 2024-03-06 snapshot.
WITH s AS (SELECT DISTINCT user_id, login, gravatar_id, avatar_url, url FROM user_snapshots
           WHERE taken_at = TIMESTAMPTZ '2024-03-06 00:00:00+00' AND user_id IS NOT NULL)
SELECT 'user:' || user_id || ':' || field AS key, value FROM (
  SELECT user_id, 'login' AS field, login AS value FROM s UNION ALL
  SELECT user_id, 'gravatar_id', gravatar_id FROM s UNION ALL
  SELECT user_id, 'avatar_url', avatar_url FROM s UNION ALL
  SELECT user_id, 'url', url FROM s)
WHERE value IS NOT NULL
