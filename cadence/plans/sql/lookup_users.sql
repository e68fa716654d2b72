-- Stored accounts found by each sign-up request's username (exact) and email (ignoring case).
WITH keys AS (SELECT DISTINCT signup_id, username, email FROM signup)
SELECT k.signup_id, 'username' AS by, u.id AS user_id FROM keys k JOIN app_user u ON u.username = k.username
UNION ALL
SELECT k.signup_id, 'email', u.id FROM keys k JOIN app_user u ON lower(u.email) = lower(k.email)
