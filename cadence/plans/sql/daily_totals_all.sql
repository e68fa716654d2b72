-- Zero-filled daily quantity sums of each user over all of the user's habits, inactive ones
-- included, for the 30 local days ending on the user's local date of 2025-11-02 12:00 UTC.
WITH u AS (
    SELECT id AS user_id, tz AS zone,
           CAST(timezone(tz, TIMESTAMPTZ '2025-11-02 12:00:00+00') AS DATE) AS today
    FROM app_user WHERE tz IN (SELECT name FROM pg_timezone_names())
),
days AS (
    SELECT user_id, zone, CAST(unnest(generate_series(today - 29, today, INTERVAL 1 DAY)) AS DATE) AS day FROM u
),
logs AS (
    SELECT h.user_id, l.occurred_at, l.quantity FROM habit_log l JOIN habit h ON l.habit_id = h.id
)
SELECT d.user_id, d.day, CAST(coalesce(sum(l.quantity), 0) AS DECIMAL(22,2)) AS total
FROM days d
LEFT JOIN logs l ON l.user_id = d.user_id AND CAST(timezone(d.zone, l.occurred_at) AS DATE) = d.day
GROUP BY d.user_id, d.day
