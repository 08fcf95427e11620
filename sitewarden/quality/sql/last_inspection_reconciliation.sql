WITH history AS (
    SELECT equipment_id, max(inspection_date) AS history_date
    FROM inspections
    WHERE inspection_date <= DATE '2026-06-30'
    GROUP BY ALL
)
SELECT equipment_id, last_inspection_date AS stored_date, history_date, status AS stored_status,
       if(coalesce(history_date, install_date) + 365 < DATE '2026-06-30', 'Overdue', 'Compliant')
           AS history_status
FROM equipment LEFT JOIN history USING (equipment_id)
WHERE last_inspection_date IS DISTINCT FROM history_date
