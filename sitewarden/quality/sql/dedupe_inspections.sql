SELECT min(inspection_id) AS kept_inspection_id, equipment_id, technician_id, inspection_date,
       result, count(*) AS copies
FROM inspections
GROUP BY ALL
HAVING copies > 1
