SELECT incident_id, inspection_id, site_id, equipment_id,
       incident_date - inspection_date AS days_between
FROM inspections JOIN equipment USING (equipment_id) JOIN incidents USING (site_id)
WHERE result = 'Fail' AND days_between BETWEEN 0 AND 30
