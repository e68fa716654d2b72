-- Every log labelled with its active habit's name and unit, with grouped quantity text.
WITH a AS (SELECT DISTINCT ON (id) id, name, unit_label FROM habit WHERE is_active),
t AS (
    SELECT l.id AS log_id, a.id AS hid, a.name, a.unit_label,
           regexp_replace(regexp_replace(format('{:,.2f}', CAST(l.quantity AS DOUBLE)), '0+$', ''), '\.$', '') AS qty_text
    FROM habit_log l LEFT JOIN a ON a.id = l.habit_id
)
SELECT log_id,
       CASE WHEN hid IS NULL THEN '—' ELSE name END AS habit_label,
       CASE WHEN regexp_matches(coalesce(unit_label, ''), '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x{85}\x{1C}-\x{1F}]')
            THEN unit_label ELSE 'count' END AS unit,
       qty_text
FROM t
