-- Each active habit's 30-day daily and cumulative series divided by max(1, series maximum).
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
    SELECT d.habit_id, d.day, coalesce(sum(l.quantity), 0) AS total
    FROM days d
    LEFT JOIN habit_log l ON l.habit_id = d.habit_id AND CAST(timezone(d.zone, l.occurred_at) AS DATE) = d.day
    GROUP BY d.habit_id, d.day
),
cum AS (
    SELECT *, sum(total) OVER (PARTITION BY habit_id ORDER BY day) AS cumulative FROM totals
)
SELECT habit_id, day,
       CAST(total AS DOUBLE) / greatest(1.0, max(CAST(total AS DOUBLE)) OVER (PARTITION BY habit_id)) AS daily_scaled,
       CAST(cumulative AS DOUBLE) / greatest(1.0, max(CAST(cumulative AS DOUBLE)) OVER (PARTITION BY habit_id)) AS cumulative_scaled
FROM cum
