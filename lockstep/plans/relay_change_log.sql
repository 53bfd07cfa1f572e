-- Every feed row as the message a relay publishes: decoded fields, key and value bytes.
WITH feed AS (
  SELECT user_id, login, gravatar_id, avatar_url, url, state, log_timestamp FROM user_log_after
  UNION ALL
  SELECT user_id, login, gravatar_id, avatar_url, url, state, log_timestamp FROM user_log_before WHERE state = 'DELETE'),
m AS (
  SELECT *, strftime(date_trunc('millisecond', log_timestamp AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M:%S.%f') AS log_text
  FROM feed)
SELECT user_id, login, gravatar_id, avatar_url, url, state, log_text AS log_timestamp,
       encode(CAST(user_id AS VARCHAR)) AS key,
       encode(CAST(json_object('user_id', user_id, 'login', login, 'gravatar_id', gravatar_id, 'avatar_url', avatar_url,
                               'url', url, 'state', state, 'log_timestamp', log_text) AS VARCHAR)) AS value
FROM m
