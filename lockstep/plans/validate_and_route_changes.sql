-- Every message with its checks, status and ordered reasons.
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
routed AS (
  SELECT *, CASE WHEN corrupt THEN ['unreadable'] ELSE list_filter([
              CASE WHEN user_id IS NULL THEN 'user_id' END,
              CASE WHEN login IS NULL OR length(login) > 255 THEN 'login' END,
              CASE WHEN length(gravatar_id) > 255 OR length(avatar_url) > 255 OR length(url) > 255 THEN 'field_length' END,
              CASE WHEN state IS NULL OR state NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'state' END,
              CASE WHEN log_time IS NULL THEN 'log_timestamp' END], lambda x: x IS NOT NULL) END AS reasons
  FROM timed)
SELECT "partition", "offset", user_id, login, gravatar_id, avatar_url, url, state, log_time AS log_timestamp,
       CASE WHEN len(reasons) = 0 THEN 'valid' ELSE 'rejected' END AS status, reasons
FROM routed
