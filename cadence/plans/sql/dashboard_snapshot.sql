-- Dashboard figures per active habit as of 2025-11-02 12:00 UTC on the owner's calendar.
WITH h AS (
    SELECT h.id AS habit_id, h.user_id, h.target_per_period AS goal, u.tz AS zone,
           CAST(timezone(u.tz, TIMESTAMPTZ '2025-11-02 12:00:00+00') AS DATE) AS today
    FROM habit h JOIN app_user u ON h.user_id = u.id
    WHERE h.is_active AND u.tz IN (SELECT name FROM pg_timezone_names())
),
t AS (
    SELECT h.habit_id, h.user_id, h.goal,
           CAST(coalesce(sum(l.quantity) FILTER (WHERE CAST(timezone(h.zone, l.occurred_at) AS DATE) BETWEEN h.today - 29 AND h.today), 0) AS DECIMAL(22,2)) AS window_total,
           CAST(coalesce(sum(l.quantity) FILTER (WHERE CAST(timezone(h.zone, l.occurred_at) AS DATE) = h.today), 0) AS DECIMAL(22,2)) AS today_total
    FROM h LEFT JOIN habit_log l ON l.habit_id = h.habit_id
    GROUP BY ALL
),
p AS (
    SELECT *,
           least(100.0, 100.0 * CAST(today_total AS DOUBLE) / CASE WHEN goal = 0 THEN 1.0 ELSE CAST(goal AS DOUBLE) END) AS list_pct,
           CASE WHEN goal = 0 THEN 0.0 ELSE least(100.0, 100.0 * CAST(today_total AS DOUBLE) / CAST(goal AS DOUBLE)) END AS overview_pct
    FROM t
)
SELECT habit_id, user_id, window_total, today_total, list_pct, overview_pct,
       CAST(floor(overview_pct + 0.5) AS INTEGER) AS overview_pct_rounded
FROM p
