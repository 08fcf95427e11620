WITH totals AS (
    SELECT technician_id, count(*) AS n, count(*) FILTER (result = 'Fail') AS failed,
           sum(deficiencies_found)::BIGINT AS found
    FROM inspections
    GROUP BY ALL
)
SELECT technician_id, full_name, region, certification_level,
       n AS inspections_completed, failed AS failed_inspections, found AS total_deficiencies_found,
       (sign(found) * ((200 * abs(found) + n) // (2 * n)) * 0.01)::DECIMAL(12, 2)
           AS avg_deficiencies_per_inspection
FROM totals JOIN technicians USING (technician_id)
