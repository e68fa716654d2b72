-- References with no stored parent, with the number of child rows carrying each value.
WITH refs AS (
    SELECT 'habit' AS child_table, 'user_id' AS child_column, user_id AS value, (SELECT count(*) FROM app_user WHERE id = habit.user_id) AS found FROM habit
    UNION ALL SELECT 'user_sessions', 'user_id', user_id, (SELECT count(*) FROM app_user WHERE id = s.user_id) FROM user_sessions s
    UNION ALL SELECT 'habit_change', 'user_id', user_id, (SELECT count(*) FROM app_user WHERE id = c.user_id) FROM habit_change c
    UNION ALL SELECT 'log_change', 'user_id', user_id, (SELECT count(*) FROM app_user WHERE id = c.user_id) FROM log_change c
    UNION ALL SELECT 'log_submission', 'user_id', user_id, (SELECT count(*) FROM app_user WHERE id = p.user_id) FROM log_submission p
    UNION ALL SELECT 'import_doc', 'user_id', user_id, (SELECT count(*) FROM app_user WHERE id = d.user_id) FROM import_doc d
    UNION ALL SELECT 'habit_log', 'habit_id', habit_id, (SELECT count(*) FROM habit WHERE id = l.habit_id) FROM habit_log l
    UNION ALL SELECT 'log_change', 'habit_id', habit_id, (SELECT count(*) FROM habit WHERE id = c.habit_id) FROM log_change c
    UNION ALL SELECT 'habit_change', 'habit_id', habit_id, (SELECT count(*) FROM habit WHERE id = c.habit_id) FROM habit_change c WHERE action <> 'create'
    UNION ALL SELECT 'log_change', 'log_id', log_id, (SELECT count(*) FROM habit_log WHERE id = c.log_id) FROM log_change c
)
SELECT child_table, child_column, value, count(*) AS rows
FROM refs WHERE value IS NOT NULL AND found = 0
GROUP BY ALL
