-- Share of each month's new users who log habits in every later month, in UTC.
WITH active AS (
    SELECT DISTINCT u.id, date_trunc('month', u.created_at AT TIME ZONE 'UTC')::DATE AS cohort,
        date_trunc('month', l.occurred_at AT TIME ZONE 'UTC')::DATE AS month
    FROM habit_log l JOIN habit h ON h.id = l.habit_id JOIN app_user u ON u.id = h.user_id
), cohorts AS (
    SELECT date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS cohort, count(*) AS n FROM app_user GROUP BY 1
), grid AS (
    SELECT cohort, n, unnest(generate_series(cohort::TIMESTAMP, (SELECT max(month) FROM active WHERE month >= cohort)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month
    FROM cohorts
)
SELECT cohort AS cohort_month, datediff('month', cohort, month)::INT AS month_number, n AS cohort_users,
    count(id) AS active_users, count(id) / n AS retention
FROM grid LEFT JOIN active USING (cohort, month)
GROUP BY cohort, month, n
