-- The users of 2024-03-02 with each user's latest acceptable values from later events.
WITH ev AS (
  SELECT line_id, json_extract(body, '$.actor') AS a,
         CASE WHEN json_type(body, '$.created_at') = 'VARCHAR' THEN json_extract_string(body, '$.created_at') END AS created
  FROM event_lines WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
act AS (
  SELECT line_id,
         CASE WHEN regexp_matches(created, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$')
              THEN TRY_CAST(replace(replace(created, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS created_at,
         CASE WHEN json_type(a, '$.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(CAST(json_extract(a, '$.id') AS VARCHAR) AS BIGINT) END AS user_id,
         CASE WHEN json_type(a, '$.login') = 'VARCHAR' THEN json_extract_string(a, '$.login') END AS login,
         CASE WHEN json_type(a, '$.gravatar_id') = 'VARCHAR' THEN json_extract_string(a, '$.gravatar_id') END AS gravatar_id,
         CASE WHEN json_type(a, '$.avatar_url') = 'VARCHAR' THEN json_extract_string(a, '$.avatar_url') END AS avatar_url,
         CASE WHEN json_type(a, '$.url') = 'VARCHAR' THEN json_extract_string(a, '$.url') END AS url
  FROM ev),
news AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, line_id DESC) AS rn FROM act
    WHERE user_id IS NOT NULL AND login IS NOT NULL AND created_at > TIMESTAMP '2024-03-02 00:00:00'
      AND length(login) <= 255 AND coalesce(length(gravatar_id), 0) <= 255 AND coalesce(length(avatar_url), 0) <= 255
      AND coalesce(length(url), 0) <= 255)
  WHERE rn = 1),
base AS (SELECT DISTINCT user_id, login, gravatar_id, avatar_url, url FROM user_snapshots
         WHERE taken_at = TIMESTAMPTZ '2024-03-02 00:00:00+00' AND user_id IS NOT NULL)
SELECT coalesce(n.user_id, b.user_id) AS user_id,
       CASE WHEN n.user_id IS NULL THEN b.login ELSE n.login END AS login,
       CASE WHEN n.user_id IS NULL THEN b.gravatar_id ELSE n.gravatar_id END AS gravatar_id,
       CASE WHEN n.user_id IS NULL THEN b.avatar_url ELSE n.avatar_url END AS avatar_url,
       CASE WHEN n.user_id IS NULL THEN b.url ELSE n.url END AS url,
       CASE WHEN b.user_id IS NULL THEN 'inserted'
            WHEN n.user_id IS NOT NULL AND (n.login, n.gravatar_id, n.avatar_url, n.url)
                 IS DISTINCT FROM (b.login, b.gravatar_id, b.avatar_url, b.url) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM base AS b FULL JOIN news AS n ON b.user_id = n.user_id
