WITH totals AS (
    SELECT technician_id, count(*) AS n, count(*) FILTER (result = 'Fail') AS failed,
           sum(deficiencies_found)::BIGINT AS found, max(inspection_date) AS last_inspection_date
    FROM inspections SEMI JOIN technicians USING (technician_id)
    GROUP BY ALL
)
SELECT technician_id,
       n AS inspections_completed, failed AS failed_inspections, found AS total_deficiencies_found,
       (sign(found) * ((200 * abs(found) + n) // (2 * n)) * 0.01)::DECIMAL(12, 2)
           AS avg_deficiencies_per_inspection,
       last_inspection_date
FROM totals
