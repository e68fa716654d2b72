-- Stored habits after their latest valid full or feed-form update, each change checked alone.
WITH c AS (SELECT DISTINCT ON (change_id) * FROM habit_change WHERE action IN ('update', 'update_feed')),
chk AS (
    SELECT c.*, h.user_id AS owner, h.id AS hid
    FROM c LEFT JOIN (SELECT DISTINCT ON (id) id, user_id FROM habit) h ON h.id = c.habit_id
),
ok AS (
    SELECT * FROM chk
    WHERE hid IS NOT NULL
      AND (user_id IS NULL OR user_id = owner)
      AND name IS NOT NULL
      AND name != ''
      AND target_per_period IS NOT NULL AND abs(target_per_period) < 10000000000
      AND (action = 'update_feed' OR (
            agg IN ('sum', 'count', 'boolean') AND period IN ('daily', 'weekly', 'monthly', 'rolling')
            AND per_log_default_qty IS NOT NULL AND anchor_date IS NOT NULL AND is_active IS NOT NULL
            AND week_start_dow BETWEEN 0 AND 6 AND month_anchor_day BETWEEN 1 AND 28
            AND coalesce(rolling_len_days >= 1, true)
            AND (tz IS NULL OR tz IN (SELECT name FROM pg_timezone_names()))))
),
w AS (SELECT DISTINCT ON (habit_id) * FROM ok ORDER BY habit_id, change_id DESC)
SELECT h.id, w.name, nullif(w.unit_label, '') AS unit_label,
       CASE WHEN w.action = 'update' THEN w.agg ELSE h.agg END AS agg,
       CAST(w.target_per_period AS DECIMAL(12,2)) AS target_per_period,
       CASE WHEN w.action = 'update' THEN w.per_log_default_qty ELSE h.per_log_default_qty END AS per_log_default_qty,
       CASE WHEN w.action = 'update' THEN w.period ELSE h.period END AS period,
       CASE WHEN w.action = 'update' THEN w.week_start_dow ELSE h.week_start_dow END AS week_start_dow,
       CASE WHEN w.action = 'update' THEN w.month_anchor_day ELSE h.month_anchor_day END AS month_anchor_day,
       CASE WHEN w.action = 'update' THEN w.rolling_len_days ELSE h.rolling_len_days END AS rolling_len_days,
       CASE WHEN w.action = 'update' THEN w.anchor_date ELSE h.anchor_date END AS anchor_date,
       CASE WHEN w.action = 'update' THEN w.tz ELSE h.tz END AS tz,
       CASE WHEN w.action = 'update' THEN w.is_active ELSE h.is_active END AS is_active
FROM habit h JOIN w ON w.habit_id = h.id
