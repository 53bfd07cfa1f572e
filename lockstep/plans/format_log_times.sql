-- Each after-log time as wire text: UTC, milliseconds, six fraction digits.
SELECT log_id, strftime(date_trunc('millisecond', log_timestamp AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M:%S.%f') AS log_text
FROM user_log_after
