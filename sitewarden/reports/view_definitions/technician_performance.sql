WITH totals AS (
    SELECT technician_id, count(*) AS inspections_completed,
           count_if(result = 'Fail') AS failed_inspections,
           coalesce(sum(deficiencies_found), 0) AS total_deficiencies_found
    FROM {inspections}
    GROUP BY technician_id
)
SELECT technician_id, full_name, region, certification_level, inspections_completed,
       failed_inspections, total_deficiencies_found,
       (total_deficiencies_found::DECIMAL(19) / inspections_completed)::DECIMAL(12, 2)
           AS avg_deficiencies_per_inspection
FROM totals JOIN {technicians} USING (technician_id)
