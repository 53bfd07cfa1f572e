-- Sent changes without an equal message within an hour, once both sides are past that hour.
WITH raw AS (SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS t FROM relay_topic),
un AS (SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'VARCHAR' THEN json_extract_string(t, '$') ELSE t END AS j FROM raw),
obj AS (SELECT *, CASE WHEN json_valid(j) AND json_type(j) = 'OBJECT' THEN j END AS o FROM un),
m AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN json_type(o, '$.seq') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(CAST(json_extract(o, '$.seq') AS VARCHAR) AS BIGINT) END AS seq,
         CASE WHEN json_type(o, '$.user_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(CAST(json_extract(o, '$.user_id') AS VARCHAR) AS BIGINT) END AS user_id,
         CASE WHEN json_type(o, '$.login') = 'VARCHAR' THEN json_extract_string(o, '$.login') END AS login,
         CASE WHEN json_type(o, '$.gravatar_id') = 'VARCHAR' THEN json_extract_string(o, '$.gravatar_id') END AS gravatar_id,
         CASE WHEN json_type(o, '$.avatar_url') = 'VARCHAR' THEN json_extract_string(o, '$.avatar_url') END AS avatar_url,
         CASE WHEN json_type(o, '$.url') = 'VARCHAR' THEN json_extract_string(o, '$.url') END AS url,
         CASE WHEN json_type(o, '$.state') = 'VARCHAR' THEN json_extract_string(o, '$.state') END AS state,
         CASE WHEN json_type(o, '$.log_timestamp') = 'VARCHAR' THEN json_extract_string(o, '$.log_timestamp') END AS log_timestamp
  FROM obj WHERE o IS NOT NULL),
ends AS (SELECT (SELECT max(sent_at) FROM relay_sent) AS s, (SELECT max("timestamp") FROM relay_topic) AS r)
SELECT seq, "partition", sent_at, user_id, login, gravatar_id, avatar_url, url, state, log_timestamp
FROM relay_sent AS c, ends
WHERE kind = 'change' AND least(ends.s, ends.r) > sent_at + INTERVAL 1 HOUR AND NOT EXISTS (
  SELECT 1 FROM m WHERE m.seq = c.seq AND m.user_id IS NOT DISTINCT FROM c.user_id AND m.login IS NOT DISTINCT FROM c.login
    AND m.gravatar_id IS NOT DISTINCT FROM c.gravatar_id AND m.avatar_url IS NOT DISTINCT FROM c.avatar_url
    AND m.url IS NOT DISTINCT FROM c.url AND m.state IS NOT DISTINCT FROM c.state
    AND m.log_timestamp IS NOT DISTINCT FROM c.log_timestamp
    AND m."timestamp" >= c.sent_at AND m."timestamp" <= c.sent_at + INTERVAL 1 HOUR)
