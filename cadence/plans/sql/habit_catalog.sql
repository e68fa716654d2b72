-- One readable report row per habit.
WITH h AS (
    SELECT *,
           regexp_replace(regexp_replace(CAST(target_per_period AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS target_txt,
           regexp_replace(regexp_replace(CAST(per_log_default_qty AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') AS qty_txt,
           coalesce(CAST(rolling_len_days AS VARCHAR), '?') AS n_txt
    FROM habit
),
t AS (
    SELECT id, name, is_active, created_at, agg, tz,
           concat_ws(' ', target_txt, unit_label,
                     CASE period WHEN 'daily' THEN 'per day' WHEN 'weekly' THEN 'per week' WHEN 'monthly' THEN 'per month'
                                 WHEN 'rolling' THEN 'over ' || n_txt || ' days' END) AS target_raw,
           concat_ws(' ', qty_txt, unit_label) AS default_raw,
           CASE period WHEN 'weekly' THEN 'week starts DOW=' || CAST(week_start_dow AS VARCHAR)
                       WHEN 'monthly' THEN 'month anchor day=' || CAST(month_anchor_day AS VARCHAR)
                       WHEN 'rolling' THEN 'length=' || n_txt || ' days, anchor=' || strftime(anchor_date, '%Y-%m-%d')
                       WHEN 'daily' THEN 'calendar-aligned day' END AS settings_raw
    FROM h
)
SELECT id AS habit_id, name,
       CASE WHEN is_active THEN 'Active' ELSE 'Archived' END AS status,
       strftime(created_at AT TIME ZONE 'UTC', '%b %-d, %Y') AS created_text,
       regexp_replace(regexp_replace(target_raw, '[\s\x{00A0}\x{3000}\x{FEFF}\x{2000}-\x{200A}]+', ' ', 'g'), '^ | $', '', 'g') AS target_text,
       agg AS aggregation,
       regexp_replace(regexp_replace(default_raw, '[\s\x{00A0}\x{3000}\x{FEFF}\x{2000}-\x{200A}]+', ' ', 'g'), '^ | $', '', 'g') AS default_text,
       regexp_replace(regexp_replace(settings_raw, '[\s\x{00A0}\x{3000}\x{FEFF}\x{2000}-\x{200A}]+', ' ', 'g'), '^ | $', '', 'g') AS settings_text,
       tz AS tz_override
FROM t
