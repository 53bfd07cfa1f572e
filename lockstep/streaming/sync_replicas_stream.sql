-- The 2024-03-02 snapshot with the valid change messages applied; the last per user wins.
WITH raw AS (SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS t FROM change_topic),
un AS (SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'VARCHAR' THEN json_extract_string(t, '$') ELSE t END AS j FROM raw),
obj AS (SELECT *, CASE WHEN json_valid(j) AND json_type(j) = 'OBJECT' THEN j END AS o FROM un),
dec AS (
  SELECT "partition", "offset", key, value, "timestamp", o IS NULL AS corrupt,
         CASE WHEN json_type(o, '$.user_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(CAST(json_extract(o, '$.user_id') AS VARCHAR) AS BIGINT) END AS user_id,
         CASE WHEN json_type(o, '$.login') = 'VARCHAR' THEN json_extract_string(o, '$.login') END AS login,
         CASE WHEN json_type(o, '$.gravatar_id') = 'VARCHAR' THEN json_extract_string(o, '$.gravatar_id') END AS gravatar_id,
         CASE WHEN json_type(o, '$.avatar_url') = 'VARCHAR' THEN json_extract_string(o, '$.avatar_url') END AS avatar_url,
         CASE WHEN json_type(o, '$.url') = 'VARCHAR' THEN json_extract_string(o, '$.url') END AS url,
         CASE WHEN json_type(o, '$.state') = 'VARCHAR' THEN json_extract_string(o, '$.state') END AS state,
         CASE WHEN json_type(o, '$.log_timestamp') = 'VARCHAR' THEN json_extract_string(o, '$.log_timestamp') END AS log_text
  FROM obj),
timed AS (
  SELECT *, CASE WHEN regexp_matches(log_text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                 THEN TRY_CAST(log_text AS TIMESTAMP) END AS log_time
  FROM dec),
valid AS (
  SELECT * FROM timed
  WHERE NOT corrupt AND user_id IS NOT NULL AND login IS NOT NULL AND length(login) <= 255
    AND coalesce(length(gravatar_id), 0) <= 255 AND coalesce(length(avatar_url), 0) <= 255
    AND coalesce(length(url), 0) <= 255 AND state IN ('INSERT', 'UPDATE', 'DELETE') AND log_time IS NOT NULL),
base AS (SELECT DISTINCT user_id, login, gravatar_id, avatar_url, url FROM user_snapshots
         WHERE taken_at = TIMESTAMPTZ '2024-03-02 00:00:00+00' AND user_id IS NOT NULL),
allrows AS (
  SELECT 0 AS phase, NULL::TIMESTAMP AS ts, 0::BIGINT AS o, 0 AS p, user_id, login, gravatar_id, avatar_url, url,
         'BASE' AS state FROM base
  UNION ALL
  SELECT 1, log_time, "offset", "partition", user_id, login, gravatar_id, avatar_url, url, state FROM valid),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY phase DESC, ts DESC, o DESC, p DESC) AS rn FROM allrows)
SELECT user_id, login, gravatar_id, avatar_url, url FROM ranked WHERE rn = 1 AND state <> 'DELETE'
