-- All logs of each user's habits: newest habit first, then each habit's logs in time order.
SELECT h.user_id, l.habit_id, l.id AS log_id,
       row_number() OVER (PARTITION BY h.user_id ORDER BY h.created_at DESC, h.id DESC, l.occurred_at, l.id) AS position
FROM habit_log l JOIN habit h ON l.habit_id = h.id
