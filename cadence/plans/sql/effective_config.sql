-- Each habit with its owner and the zone its periods use: the habit's override, else the user's.
SELECT h.id AS habit_id, h.user_id, coalesce(h.tz, u.tz) AS zone,
       coalesce(coalesce(h.tz, u.tz) IN (SELECT name FROM pg_timezone_names()), false) AS zone_valid,
       h.agg, h.period, h.target_per_period, h.week_start_dow, h.rolling_len_days, h.anchor_date, h.is_active
FROM habit h JOIN app_user u ON h.user_id = u.id
