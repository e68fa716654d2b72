-- The latest 50 logs per user (all habits of existing owners) and per active habit,
-- newest minute first, ties in the client's order.
WITH logs AS (
    SELECT l.id AS log_id, l.habit_id, l.occurred_at, h.user_id, h.is_active, h.created_at AS habit_created_at
    FROM habit_log l JOIN habit h ON l.habit_id = h.id
    WHERE h.user_id IN (SELECT id FROM app_user)
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY user_id ORDER BY date_trunc('minute', occurred_at) DESC,
                           habit_created_at DESC, habit_id DESC, occurred_at, log_id) AS user_pos,
        row_number() OVER (PARTITION BY habit_id ORDER BY date_trunc('minute', occurred_at) DESC,
                           occurred_at, log_id) AS habit_pos
    FROM logs
)
SELECT 'user' AS scope, user_id AS owner_id, CAST(user_pos AS INTEGER) AS position, log_id FROM ranked WHERE user_pos <= 50
UNION ALL
SELECT 'habit', habit_id, CAST(habit_pos AS INTEGER), log_id FROM ranked WHERE is_active AND habit_pos <= 50
