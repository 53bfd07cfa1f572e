-- The first stored row of user 777 in a fixed order, or nothing.
SELECT user_id, login, gravatar_id, avatar_url, url, spark_temp FROM user_rows WHERE user_id = 777
ORDER BY login NULLS FIRST, gravatar_id NULLS FIRST, avatar_url NULLS FIRST, url NULLS FIRST, spark_temp NULLS FIRST
LIMIT 1
