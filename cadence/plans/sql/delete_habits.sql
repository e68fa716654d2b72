-- Habits deleted by delete changes from nobody or from their owner, with their log counts.
WITH targets AS (
    SELECT DISTINCT h.id AS habit_id
    FROM habit h JOIN habit_change c ON c.habit_id = h.id AND c.action = 'delete'
    WHERE c.user_id IS NULL OR c.user_id = h.user_id
)
SELECT t.habit_id, CAST((SELECT count(*) FROM habit_log l WHERE l.habit_id = t.habit_id) AS BIGINT) AS logs_deleted
FROM targets t
