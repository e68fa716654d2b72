-- Every bucket of the rollup range paired with each log whose local date it holds; empty buckets once.
WITH cfg AS (
    SELECT h.id AS habit_id, h.agg, h.period, h.target_per_period, h.week_start_dow,
           h.rolling_len_days, h.anchor_date, coalesce(h.tz, u.tz) AS zone
    FROM habit h
    JOIN app_user u ON h.user_id = u.id
    WHERE coalesce(h.tz, u.tz) IN (SELECT name FROM pg_timezone_names())
),
edges AS (
    SELECT cfg.*, d.which,
        CASE
            WHEN period = 'daily' THEN d.day
            WHEN period = 'weekly' AND week_start_dow BETWEEN 0 AND 6
                THEN d.day - CAST((dayofweek(d.day) - week_start_dow + 7) % 7 AS INTEGER)
            WHEN period = 'monthly' THEN CAST(date_trunc('month', d.day) AS DATE)
            WHEN period = 'rolling' AND rolling_len_days >= 1
                THEN anchor_date + CAST(rolling_len_days * floor(datediff('day', anchor_date, d.day) / rolling_len_days::DOUBLE) AS INTEGER)
        END AS edge
    FROM cfg, (VALUES ('first', DATE '2025-03-01'), ('last', DATE '2025-03-31')) d(which, day)
),
ranges AS (
    SELECT habit_id, any_value(agg) AS agg, any_value(period) AS period,
           any_value(target_per_period) AS target_per_period, any_value(rolling_len_days) AS len,
           max(edge) FILTER (WHERE which = 'first') AS first_start,
           max(edge) FILTER (WHERE which = 'last') AS last_start,
           any_value(zone) AS zone
    FROM edges GROUP BY habit_id
),
steps AS (
    SELECT *, CASE period
        WHEN 'daily' THEN INTERVAL 1 DAY
        WHEN 'weekly' THEN INTERVAL 7 DAY
        WHEN 'monthly' THEN INTERVAL 1 MONTH
        WHEN 'rolling' THEN to_days(len)
    END AS step
    FROM ranges WHERE first_start IS NOT NULL AND last_start IS NOT NULL
),
grid AS (
    SELECT habit_id, agg, period, target_per_period, zone, step,
           unnest(generate_series(first_start::TIMESTAMP, last_start::TIMESTAMP, step)) AS bucket_start
    FROM steps
),
grid2 AS (
    SELECT *, bucket_start + step AS bucket_end FROM grid
)
SELECT g.habit_id, g.bucket_start, g.bucket_end, l.id AS log_id, l.quantity
FROM grid2 g
LEFT JOIN habit_log l
  ON l.habit_id = g.habit_id
 AND CAST(timezone(g.zone, l.occurred_at) AS DATE) >= CAST(g.bucket_start AS DATE)
 AND CAST(timezone(g.zone, l.occurred_at) AS DATE) < CAST(g.bucket_end AS DATE)
