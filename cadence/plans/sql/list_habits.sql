-- Every user's active habits, newest first, numbered from 1.
SELECT user_id, id AS habit_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS INTEGER) AS position
FROM habit WHERE is_active
