-- Replaying captured images on the old snapshot against the new one; empty when capture is right.
WITH o AS (SELECT DISTINCT user_id, login, gravatar_id, avatar_url, url FROM user_snapshots
           WHERE taken_at = TIMESTAMPTZ '2024-03-02 00:00:00+00' AND user_id IS NOT NULL),
n AS (SELECT DISTINCT user_id, login, gravatar_id, avatar_url, url FROM user_snapshots
      WHERE taken_at = TIMESTAMPTZ '2024-03-06 00:00:00+00' AND user_id IS NOT NULL),
deleted AS (SELECT o.user_id FROM o LEFT JOIN n ON o.user_id = n.user_id WHERE n.user_id IS NULL),
after AS (
  SELECT n.* FROM n LEFT JOIN o ON n.user_id = o.user_id
  WHERE o.user_id IS NULL OR n.login IS DISTINCT FROM o.login OR n.gravatar_id IS DISTINCT FROM o.gravatar_id
     OR n.avatar_url IS DISTINCT FROM o.avatar_url OR n.url IS DISTINCT FROM o.url),
replay AS (
  SELECT * FROM o WHERE user_id NOT IN (SELECT user_id FROM deleted) AND user_id NOT IN (SELECT user_id FROM after)
  UNION ALL SELECT * FROM after)
SELECT user_id, login, gravatar_id, avatar_url, url, 'replay_only' AS side FROM (SELECT * FROM replay EXCEPT ALL SELECT * FROM n)
UNION ALL
SELECT user_id, login, gravatar_id, avatar_url, url, 'snapshot_only' FROM (SELECT * FROM n EXCEPT ALL SELECT * FROM replay)
