SELECT user_id, user_name, db AS database, COUNT(*) OVER (PARTITION BY db) > 1 AS shared
FROM (SELECT user_id, user_name, regexp_replace(user_name, '[^a-zA-Z0-9]', '_', 'g') || '_db' AS db FROM notebook_users)
