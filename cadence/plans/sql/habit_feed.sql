-- Active habits in the client feed shape.
SELECT user_id, CAST(id AS VARCHAR) AS id, name, coalesce(unit_label, '') AS unit, CAST(target_per_period AS DOUBLE) AS goal
FROM habit WHERE is_active
