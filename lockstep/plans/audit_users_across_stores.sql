-- Users whose document or key-value copy differs from the primary user table.
WITH p AS (
  SELECT *, true AS here FROM (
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
  ) WHERE user_id IS NOT NULL),
c AS (
  SELECT *, true AS here FROM (
    WITH d AS (
      SELECT oid,
             CASE WHEN json_type(doc, '$.user_id') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(CAST(json_extract(doc, '$.user_id') AS VARCHAR) AS BIGINT) END AS user_id,
             CASE WHEN json_type(doc, '$.login') = 'VARCHAR' THEN json_extract_string(doc, '$.login') END AS login,
             CASE WHEN json_type(doc, '$.gravatar_id') = 'VARCHAR' THEN json_extract_string(doc, '$.gravatar_id') END AS gravatar_id,
             CASE WHEN json_type(doc, '$.avatar_url') = 'VARCHAR' THEN json_extract_string(doc, '$.avatar_url') END AS avatar_url,
             CASE WHEN json_type(doc, '$.url') = 'VARCHAR' THEN json_extract_string(doc, '$.url') END AS url,
             CASE WHEN json_type(doc, '$.state') = 'VARCHAR' THEN json_extract_string(doc, '$.state') END AS state,
             CASE WHEN json_type(doc, '$.log_timestamp') = 'VARCHAR' THEN json_extract_string(doc, '$.log_timestamp') END AS log_text
      FROM user_docs WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
    timed AS (
      SELECT *, CASE WHEN regexp_matches(log_text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                     THEN TRY_CAST(log_text AS TIMESTAMP) END AS log_time
      FROM d WHERE user_id IS NOT NULL AND login IS NOT NULL),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY log_time DESC NULLS LAST, oid DESC) AS rn FROM timed)
    SELECT user_id, oid, login, gravatar_id, avatar_url, url FROM ranked WHERE rn = 1 AND state IS DISTINCT FROM 'DELETE'
  )),
parts AS (
  SELECT regexp_extract(key, '^user:(-?[0-9]+):(login|gravatar_id|avatar_url|url)$', 1) AS id,
         regexp_extract(key, '^user:(-?[0-9]+):(login|gravatar_id|avatar_url|url)$', 2) AS field, value
  FROM kv_pairs
  UNION ALL
  SELECT regexp_extract(member, '^user:(-?[0-9]+)$', 1), 'member', '' FROM kv_members WHERE set_name = 'user_id'),
k AS (
  SELECT TRY_CAST(id AS BIGINT) AS user_id, bool_or(field = 'member') AS listed,
         max(value) FILTER (field = 'login') AS login, max(value) FILTER (field = 'gravatar_id') AS gravatar_id,
         max(value) FILTER (field = 'avatar_url') AS avatar_url, max(value) FILTER (field = 'url') AS url
  FROM parts WHERE CAST(TRY_CAST(id AS BIGINT) AS VARCHAR) = id GROUP BY id),
j AS (
  SELECT coalesce(p.user_id, c.user_id, k.user_id) AS user_id,
         CASE WHEN p.here AND c.here IS NULL THEN 'missing' WHEN p.here IS NULL AND c.here THEN 'surplus'
              WHEN p.here AND (p.login, p.gravatar_id, p.avatar_url, p.url)
                   IS DISTINCT FROM (c.login, c.gravatar_id, c.avatar_url, c.url) THEN 'different'
              ELSE 'ok' END AS document_status,
         CASE WHEN p.here AND k.user_id IS NULL THEN 'missing' WHEN p.here IS NULL AND k.user_id IS NOT NULL THEN 'surplus'
              WHEN p.here AND (NOT k.listed OR (p.login, p.gravatar_id, p.avatar_url, p.url)
                   IS DISTINCT FROM (k.login, k.gravatar_id, k.avatar_url, k.url)) THEN 'different'
              ELSE 'ok' END AS key_value_status
  FROM p FULL JOIN c ON p.user_id = c.user_id FULL JOIN k ON k.user_id = coalesce(p.user_id, c.user_id))
SELECT * FROM j WHERE document_status <> 'ok' OR key_value_status <> 'ok'
