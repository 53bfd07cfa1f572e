-- The replica rebuilt from the 2024-03-06 snapshot: field entries plus the user index set.
WITH s AS (SELECT DISTINCT user_id, login, gravatar_id, avatar_url, url FROM user_snapshots
           WHERE taken_at = TIMESTAMPTZ '2024-03-06 00:00:00+00' AND user_id IS NOT NULL)
SELECT 'entry' AS kind, 'user:' || user_id || ':' || field AS name, value FROM (
  SELECT user_id, 'login' AS field, login AS value FROM s UNION ALL
  SELECT user_id, 'gravatar_id', gravatar_id FROM s UNION ALL
  SELECT user_id, 'avatar_url', avatar_url FROM s UNION ALL
  SELECT user_id, 'url', url FROM s)
WHERE value IS NOT NULL
UNION ALL
SELECT DISTINCT 'member', 'user_id', 'user:' || user_id FROM s
