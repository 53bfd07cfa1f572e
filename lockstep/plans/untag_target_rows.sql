-- The relational table as readers see it once a load is validated.
SELECT user_id, login, gravatar_id, avatar_url, url FROM user_rows
