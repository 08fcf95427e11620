SELECT 'Inspections With Invalid Technician' AS check_name, count(*) AS issues_found
FROM inspections ANTI JOIN technicians USING (technician_id)
