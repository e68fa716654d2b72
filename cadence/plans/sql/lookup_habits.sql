-- Stored habits named by any habit change, active or not.
SELECT * FROM habit WHERE id IN (SELECT habit_id FROM habit_change WHERE habit_id IS NOT NULL)
