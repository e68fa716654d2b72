-- Logs in the client feed shape in the owner's local time, to the minute.
WITH x AS (
    SELECT h.user_id, l.id, l.habit_id, l.quantity, timezone(u.tz, l.occurred_at) AS local
    FROM habit_log l JOIN habit h ON l.habit_id = h.id JOIN app_user u ON h.user_id = u.id
    WHERE u.tz IN (SELECT name FROM pg_timezone_names())
)
SELECT user_id, CAST(id AS VARCHAR) AS id, CAST(habit_id AS VARCHAR) AS habitId,
       strftime(local, '%Y-%m-%dT%H:%M') AS date,
       strftime(local, '%b %-d, %Y at %-I:%M') || lower(strftime(local, '%p')) AS date_display,
       CAST(quantity AS DOUBLE) AS qty
FROM x
