SELECT 'Orphaned Equipment (broken FK)' AS check_name, count(*) AS issues_found
FROM equipment ANTI JOIN sites USING (site_id)
