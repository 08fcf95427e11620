SELECT 'Orphaned Equipment (broken FK)' AS check_name, count(*) AS issues_found
FROM equipment ANTI JOIN sites USING (site_id)
UNION ALL
SELECT 'Customers Missing Name' AS check_name,
       count(*) FILTER (regexp_full_match(coalesce(customer_name, ''), ' *')) AS issues_found
FROM customers
UNION ALL
SELECT 'Duplicate Inspections' AS check_name, count(*) FILTER (copy_no = 2) AS issues_found
FROM (
    SELECT row_number() OVER (PARTITION BY equipment_id, technician_id, inspection_date, result)
               AS copy_no
    FROM inspections
)
UNION ALL
SELECT 'Illogical Due Dates' AS check_name,
       count(*) FILTER (next_due_date < install_date) AS issues_found
FROM equipment
UNION ALL
SELECT 'Inspections With Invalid Technician' AS check_name, count(*) AS issues_found
FROM inspections ANTI JOIN technicians USING (technician_id)
