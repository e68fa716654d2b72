-- Logs whose quantity is more than 100 times the median quantity of their habit.
WITH ordered AS (
    SELECT habit_id, quantity, row_number() OVER (PARTITION BY habit_id ORDER BY quantity) AS k, count(*) OVER (PARTITION BY habit_id) AS n
    FROM habit_log
), medians AS (
    SELECT habit_id, (sum(quantity) * (CASE WHEN count(*) = 1 THEN 2 ELSE 1 END) * 0.5)::DECIMAL(13, 3) AS median_quantity
    FROM ordered WHERE 2 * k IN (n, n + 1, n + 2) GROUP BY habit_id
)
SELECT l.id, l.habit_id, l.quantity, m.median_quantity
FROM habit_log l JOIN medians m USING (habit_id)
WHERE m.median_quantity > 0 AND l.quantity > 100 * m.median_quantity
