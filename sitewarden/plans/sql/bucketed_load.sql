SELECT site_id,
       (SELECT count(*) FROM equipment e WHERE e.site_id = s.site_id) AS total_equipment,
       (SELECT count(*) FROM inspections JOIN equipment e USING (equipment_id)
        WHERE e.site_id = s.site_id) AS inspection_count,
       (SELECT count(*) FROM incidents i WHERE i.site_id = s.site_id) AS incident_count
FROM sites s
