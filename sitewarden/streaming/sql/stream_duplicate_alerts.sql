SELECT min(upload_id) AS lowest_upload_id, equipment_id, technician_id, inspection_date, result,
       count(DISTINCT upload_id) AS copies
FROM inspection_uploads
GROUP BY ALL
HAVING copies > 1
