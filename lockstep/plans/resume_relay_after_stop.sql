-- Relay, stop, resume: poll 1 sends each log's rows up to the last one logged before
-- 2024-03-04 00:00 UTC (commit order), poll 2 sends every other row; each row exactly once.
WITH feed AS (
  SELECT 'after' AS source_log, log_id, user_id, login, gravatar_id, avatar_url, url, state, log_timestamp FROM user_log_after
  UNION ALL
  SELECT 'before', log_id, user_id, login, gravatar_id, avatar_url, url, state, log_timestamp FROM user_log_before
  WHERE state = 'DELETE'),
cuts AS (
  SELECT source_log, max(log_id) AS cut FROM feed WHERE log_timestamp < TIMESTAMPTZ '2024-03-04 00:00:00+00'
  GROUP BY source_log),
m AS (
  SELECT f.*, strftime(date_trunc('millisecond', log_timestamp AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M:%S.%f') AS log_text,
         CASE WHEN f.log_id <= c.cut THEN 1 ELSE 2 END AS poll
  FROM feed f LEFT JOIN cuts c ON f.source_log = c.source_log)
SELECT user_id, login, gravatar_id, avatar_url, url, state, log_text AS log_timestamp,
       encode(CAST(user_id AS VARCHAR)) AS key,
       encode(CAST(json_object('user_id', user_id, 'login', login, 'gravatar_id', gravatar_id, 'avatar_url', avatar_url,
                               'url', url, 'state', state, 'log_timestamp', log_text) AS VARCHAR)) AS value,
       poll
FROM m
