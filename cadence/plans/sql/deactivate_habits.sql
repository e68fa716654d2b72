-- Every stored habit with is_active cleared when a deactivate change from nobody or its owner names it.
SELECT h.id,
       CASE WHEN EXISTS (SELECT 1 FROM habit_change c WHERE c.action = 'deactivate' AND c.habit_id = h.id
                         AND (c.user_id IS NULL OR c.user_id = h.user_id)) THEN false ELSE h.is_active END AS is_active
FROM habit h
