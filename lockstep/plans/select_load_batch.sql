-- The rows of one load (tag 'spark_write') in the relational table, without the tag.
SELECT user_id, login, gravatar_id, avatar_url, url FROM user_rows WHERE spark_temp = 'spark_write'
