WITH reports AS (
    SELECT equipment_id, max(inspection_date) AS reported
    FROM inspection_uploads
    WHERE inspection_date <= DATE '2026-06-30'
    GROUP BY ALL
)
SELECT equipment_id, reported AS last_inspection_date, reported + 365 AS next_due_date,
       if(reported + 365 < DATE '2026-06-30', 'Overdue', 'Compliant') AS status,
       e.status AS previous_status
FROM equipment e JOIN reports USING (equipment_id)
WHERE e.last_inspection_date IS NULL OR reported > e.last_inspection_date
