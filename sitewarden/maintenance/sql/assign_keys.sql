SELECT (SELECT coalesce(max(inspection_id), 0) FROM inspections)
           + row_number() OVER (ORDER BY recorded_at, upload_id) AS inspection_id,
       upload_id, equipment_id, technician_id, inspection_date, result,
       coalesce(deficiencies_found, 0) AS deficiencies_found, notes
FROM (SELECT DISTINCT * FROM inspection_uploads)
WHERE equipment_id IS NOT NULL AND technician_id IS NOT NULL
  AND inspection_date IS NOT NULL AND result IS NOT NULL
