WITH chosen AS (
    SELECT technician_id, full_name
    FROM technicians JOIN inspections USING (technician_id)
    GROUP BY technician_id, full_name
    ORDER BY count(*) DESC, technician_id
    LIMIT 10
)
SELECT inspection_id, technician_id, full_name, equipment_id, inspection_date, result,
       deficiencies_found, notes
FROM inspections JOIN chosen USING (technician_id)
