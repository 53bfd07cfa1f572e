-- The relational target after a full refresh from the 2024-03-06 snapshot: accepted rows only.
SELECT user_id, login, gravatar_id, avatar_url, url FROM user_snapshots
WHERE taken_at = TIMESTAMPTZ '2024-03-06 00:00:00+00' AND login IS NOT NULL
  AND length(login) <= 255 AND coalesce(length(gravatar_id), 0) <= 255
  AND coalesce(length(avatar_url), 0) <= 255 AND coalesce(length(url), 0) <= 255
