-- After-log rows strictly after the cursor (2024-03-04 00:00:00.000 UTC, 0).
SELECT log_id, user_id, login, gravatar_id, avatar_url, url, state, log_timestamp FROM user_log_after
WHERE log_timestamp > TIMESTAMPTZ '2024-03-04 00:00:00+00'
   OR (log_timestamp = TIMESTAMPTZ '2024-03-04 00:00:00+00' AND log_id > 0)
