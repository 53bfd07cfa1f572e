-- Each feed row with its message value: compact UTF-8 JSON of the seven fields, nulls kept.
WITH feed AS (
  SELECT 'after' AS source_log, log_id, user_id, login, gravatar_id, avatar_url, url, state, log_timestamp FROM user_log_after
  UNION ALL
  SELECT 'before', log_id, user_id, login, gravatar_id, avatar_url, url, state, log_timestamp FROM user_log_before
  WHERE state = 'DELETE'),
m AS (
  SELECT *, strftime(date_trunc('millisecond', log_timestamp AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M:%S.%f') AS log_text
  FROM feed)
SELECT source_log, log_id,
       encode(CAST(json_object('user_id', user_id, 'login', login, 'gravatar_id', gravatar_id, 'avatar_url', avatar_url,
                               'url', url, 'state', state, 'log_timestamp', log_text) AS VARCHAR)) AS value
FROM m
