SELECT DISTINCT upload_id,
       CASE WHEN equipment_id IS NULL OR technician_id IS NULL OR inspection_date IS NULL
                OR result IS NULL THEN 'missing_field'
            WHEN equipment_id NOT IN (SELECT equipment_id FROM equipment) THEN 'unknown_equipment'
            WHEN technician_id NOT IN (SELECT technician_id FROM technicians)
                THEN 'unknown_technician'
            WHEN EXISTS (
                FROM inspections i
                WHERE i.equipment_id = u.equipment_id AND i.technician_id = u.technician_id
                  AND i.inspection_date = u.inspection_date AND i.result = u.result
            ) THEN 'already_stored'
            ELSE 'accepted' END AS outcome,
       coalesce(deficiencies_found, 0) AS deficiencies_found
FROM inspection_uploads u
