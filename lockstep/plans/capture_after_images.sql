-- New images of users inserted or updated between the 2024-03-02 and 2024-03-06 snapshots.
WITH o AS (SELECT DISTINCT user_id, login, gravatar_id, avatar_url, url FROM user_snapshots
           WHERE taken_at = TIMESTAMPTZ '2024-03-02 00:00:00+00' AND user_id IS NOT NULL),
n AS (SELECT DISTINCT user_id, login, gravatar_id, avatar_url, url FROM user_snapshots
      WHERE taken_at = TIMESTAMPTZ '2024-03-06 00:00:00+00' AND user_id IS NOT NULL)
SELECT n.user_id, n.login, n.gravatar_id, n.avatar_url, n.url,
       CASE WHEN o.user_id IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS state,
       TIMESTAMPTZ '2024-03-06 00:00:00+00' AS log_timestamp
FROM n LEFT JOIN o ON n.user_id = o.user_id
WHERE o.user_id IS NULL OR n.login IS DISTINCT FROM o.login OR n.gravatar_id IS DISTINCT FROM o.gravatar_id
   OR n.avatar_url IS DISTINCT FROM o.avatar_url OR n.url IS DISTINCT FROM o.url
