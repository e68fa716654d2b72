-- Every habit's logs in time order, numbered from 1.
SELECT habit_id, id AS log_id,
       CAST(row_number() OVER (PARTITION BY habit_id ORDER BY occurred_at, id) AS INTEGER) AS position
FROM habit_log
