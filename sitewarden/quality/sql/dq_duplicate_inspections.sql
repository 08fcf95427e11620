SELECT 'Duplicate Inspections' AS check_name, count(*) FILTER (copy_no = 2) AS issues_found
FROM (
    SELECT row_number() OVER (PARTITION BY equipment_id, technician_id, inspection_date, result)
               AS copy_no
    FROM inspections
)
