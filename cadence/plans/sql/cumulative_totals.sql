-- Daily totals of each active habit over the 30-day window with their running total.
WITH h AS (
    SELECT h.id AS habit_id, u.tz AS zone,
           CAST(timezone(u.tz, TIMESTAMPTZ '2025-11-02 12:00:00+00') AS DATE) AS today
    FROM habit h JOIN app_user u ON h.user_id = u.id
    WHERE h.is_active AND u.tz IN (SELECT name FROM pg_timezone_names())
),
days AS (
    SELECT habit_id, zone, CAST(unnest(generate_series(today - 29, today, INTERVAL 1 DAY)) AS DATE) AS day FROM h
),
totals AS (
    SELECT d.habit_id, d.day, CAST(coalesce(sum(l.quantity), 0) AS DECIMAL(22,2)) AS total
    FROM days d
    LEFT JOIN habit_log l ON l.habit_id = d.habit_id AND CAST(timezone(d.zone, l.occurred_at) AS DATE) = d.day
    GROUP BY d.habit_id, d.day
)
SELECT habit_id, day, total,
       CAST(sum(total) OVER (PARTITION BY habit_id ORDER BY day) AS DECIMAL(22,2)) AS cumulative
FROM totals
