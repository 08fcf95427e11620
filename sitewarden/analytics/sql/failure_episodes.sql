WITH verdicts AS (
    SELECT equipment_id, inspection_date, bool_or(result = 'Fail') AS failing
    FROM inspections
    WHERE inspection_date <= DATE '2026-06-30'
      AND result IN ('Fail', 'Pass', 'Pass with Deficiency')
    GROUP BY ALL
)
SELECT f.equipment_id, min(f.inspection_date) AS failed_on, count(*) AS failing_days,
       p.inspection_date AS resolved_on,
       coalesce(resolved_on, DATE '2026-06-30') - failed_on AS days_open
FROM (FROM verdicts WHERE failing) f
ASOF LEFT JOIN (FROM verdicts WHERE NOT failing) p
    ON f.equipment_id = p.equipment_id AND f.inspection_date < p.inspection_date
GROUP BY f.equipment_id, p.inspection_date
