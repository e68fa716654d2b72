-- Each habit's logs during its first 30 days after creation, in time order.
SELECT l.habit_id, l.id AS log_id, l.occurred_at, l.quantity,
       CAST(row_number() OVER (PARTITION BY l.habit_id ORDER BY l.occurred_at, l.id) AS INTEGER) AS position
FROM habit_log l JOIN habit h ON l.habit_id = h.id
WHERE l.occurred_at >= h.created_at AND l.occurred_at < h.created_at + INTERVAL 30 DAY
