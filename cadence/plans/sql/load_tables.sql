-- Row count and declared column count of each stored table.
SELECT 'app_user' AS table_name, count(*) AS row_count, 6 AS column_count FROM app_user
UNION ALL SELECT 'habit', count(*), 15 FROM habit
UNION ALL SELECT 'habit_log', count(*), 6 FROM habit_log
UNION ALL SELECT 'user_sessions', count(*), 6 FROM user_sessions
