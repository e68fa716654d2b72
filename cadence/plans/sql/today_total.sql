-- Quantity logged on the owner's local date of 2025-11-02 12:00 UTC, per active habit.
WITH h AS (
    SELECT h.id AS habit_id, u.tz AS zone,
           CAST(timezone(u.tz, TIMESTAMPTZ '2025-11-02 12:00:00+00') AS DATE) AS today
    FROM habit h JOIN app_user u ON h.user_id = u.id
    WHERE h.is_active AND u.tz IN (SELECT name FROM pg_timezone_names())
)
SELECT h.habit_id, CAST(coalesce(sum(l.quantity), 0) AS DECIMAL(22,2)) AS total
FROM h LEFT JOIN habit_log l ON l.habit_id = h.habit_id AND CAST(timezone(h.zone, l.occurred_at) AS DATE) = h.today
GROUP BY h.habit_id
