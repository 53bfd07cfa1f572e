-- The after log plus the before log's deletes.
SELECT 'after' AS source_log, log_id, user_id, login, gravatar_id, avatar_url, url, state, log_timestamp FROM user_log_after
UNION ALL
SELECT 'before', log_id, user_id, login, gravatar_id, avatar_url, url, state, log_timestamp FROM user_log_before
WHERE state = 'DELETE'
