-- New habit rows of the change set with NULL settings replaced by the schema defaults.
SELECT DISTINCT ON (change_id)
       change_id, user_id, name, unit_label, coalesce(agg, 'sum') AS agg,
       CAST(coalesce(target_per_period, 1) AS DECIMAL(18,2)) AS target_per_period,
       CAST(coalesce(per_log_default_qty, 1) AS DECIMAL(12,2)) AS per_log_default_qty,
       coalesce(period, 'daily') AS period, coalesce(week_start_dow, 1) AS week_start_dow,
       coalesce(month_anchor_day, 1) AS month_anchor_day, rolling_len_days,
       coalesce(anchor_date, DATE '1970-01-05') AS anchor_date, tz, coalesce(is_active, true) AS is_active
FROM habit_change WHERE action = 'create'
