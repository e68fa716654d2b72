-- Stored logs deleted by delete changes from nobody or from the owner of the log's habit.
SELECT DISTINCT l.id AS log_id, l.habit_id
FROM habit_log l
JOIN log_change c ON c.log_id = l.id AND c.action = 'delete'
LEFT JOIN habit h ON h.id = l.habit_id
WHERE c.user_id IS NULL OR c.user_id = h.user_id
