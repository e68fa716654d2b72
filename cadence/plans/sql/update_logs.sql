-- Stored logs after their latest valid edit, each edit checked alone against the stored tables.
WITH c AS (SELECT DISTINCT * FROM log_change WHERE action = 'update'),
chk AS (
    SELECT c.*, l.id AS lid, h.user_id AS owner,
           EXISTS (SELECT 1 FROM habit t WHERE t.id = c.habit_id) AS known
    FROM c
    LEFT JOIN (SELECT DISTINCT ON (id) id, habit_id FROM habit_log) l ON l.id = c.log_id
    LEFT JOIN (SELECT DISTINCT ON (id) id, user_id FROM habit) h ON h.id = l.habit_id
),
ok AS (
    SELECT * FROM chk
    WHERE lid IS NOT NULL AND (user_id IS NULL OR user_id = owner) AND known
      AND occurred_at IS NOT NULL AND quantity >= 0
),
win AS (SELECT DISTINCT ON (log_id) * FROM ok ORDER BY log_id, change_id DESC)
SELECT l.id, w.habit_id, w.occurred_at, w.quantity, w.note, l.created_at
FROM habit_log l JOIN win w ON w.log_id = l.id
