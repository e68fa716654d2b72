-- Every stored log as written to the new snapshot, with the UTC month it is filed under.
SELECT id, habit_id, occurred_at, quantity, note, created_at, strftime(occurred_at AT TIME ZONE 'UTC', '%Y-%m') AS month
FROM habit_log
