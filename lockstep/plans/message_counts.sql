-- Changes sent and messages received per state.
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
sent AS (
  SELECT state, count(*) AS n FROM (
    SELECT state FROM user_log_after UNION ALL SELECT state FROM user_log_before WHERE state = 'DELETE') GROUP BY state),
recv AS (SELECT state, count(*) AS n, count(DISTINCT (key, value)) AS d FROM dec GROUP BY state)
SELECT coalesce(sent.state, recv.state) AS state, coalesce(sent.n, 0) AS sent, coalesce(recv.n, 0) AS received,
       coalesce(recv.d, 0) AS received_distinct
FROM sent FULL OUTER JOIN recv ON sent.state IS NOT DISTINCT FROM recv.state
