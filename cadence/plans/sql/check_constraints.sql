-- Every schema rule broken by incoming create rows (after defaults) and update rows.
WITH c AS (SELECT DISTINCT ON (change_id) * FROM habit_change WHERE action IN ('create', 'update')),
d AS (
    SELECT change_id, name,
           CASE WHEN action = 'create' THEN coalesce(agg, 'sum') ELSE agg END AS agg,
           CASE WHEN action = 'create' THEN coalesce(target_per_period, 1) ELSE target_per_period END AS target_per_period,
           CASE WHEN action = 'create' THEN coalesce(per_log_default_qty, 1) ELSE per_log_default_qty END AS per_log_default_qty,
           CASE WHEN action = 'create' THEN coalesce(period, 'daily') ELSE period END AS period,
           CASE WHEN action = 'create' THEN coalesce(week_start_dow, 1) ELSE week_start_dow END AS week_start_dow,
           CASE WHEN action = 'create' THEN coalesce(month_anchor_day, 1) ELSE month_anchor_day END AS month_anchor_day,
           rolling_len_days,
           CASE WHEN action = 'create' THEN coalesce(anchor_date, DATE '1970-01-05') ELSE anchor_date END AS anchor_date,
           tz,
           CASE WHEN action = 'create' THEN coalesce(is_active, true) ELSE is_active END AS is_active
    FROM c
)
SELECT change_id, list_sort(list_filter([
    CASE WHEN name IS NULL THEN 'null:name' END,
    CASE WHEN agg IS NULL THEN 'null:agg' END,
    CASE WHEN target_per_period IS NULL THEN 'null:target_per_period' END,
    CASE WHEN per_log_default_qty IS NULL THEN 'null:per_log_default_qty' END,
    CASE WHEN period IS NULL THEN 'null:period' END,
    CASE WHEN week_start_dow IS NULL THEN 'null:week_start_dow' END,
    CASE WHEN month_anchor_day IS NULL THEN 'null:month_anchor_day' END,
    CASE WHEN anchor_date IS NULL THEN 'null:anchor_date' END,
    CASE WHEN is_active IS NULL THEN 'null:is_active' END,
    CASE WHEN agg NOT IN ('sum', 'count', 'boolean') THEN 'enum:agg' END,
    CASE WHEN period NOT IN ('daily', 'weekly', 'monthly', 'rolling') THEN 'enum:period' END,
    CASE WHEN week_start_dow NOT BETWEEN 0 AND 6 THEN 'range:week_start_dow' END,
    CASE WHEN month_anchor_day NOT BETWEEN 1 AND 28 THEN 'range:month_anchor_day' END,
    CASE WHEN rolling_len_days < 1 THEN 'range:rolling_len_days' END,
    CASE WHEN abs(target_per_period) >= 10000000000 THEN 'overflow:target_per_period' END,
    CASE WHEN abs(per_log_default_qty) >= 10000000000 THEN 'overflow:per_log_default_qty' END,
    CASE WHEN tz IS NOT NULL AND tz NOT IN (SELECT name FROM pg_timezone_names()) THEN 'zone:tz' END
], lambda x: x IS NOT NULL)) AS violations
FROM d
