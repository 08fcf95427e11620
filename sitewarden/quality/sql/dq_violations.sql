SELECT 'Orphaned Equipment (broken FK)' AS check_name, 'equipment' AS table_name,
       equipment_id AS row_id
FROM equipment ANTI JOIN sites USING (site_id)
UNION ALL
SELECT 'Customers Missing Name', 'customers', customer_id
FROM customers WHERE regexp_full_match(coalesce(customer_name, ''), ' *')
UNION ALL
SELECT 'Duplicate Inspections', 'inspections', inspection_id
FROM inspections
QUALIFY count(*) OVER (PARTITION BY equipment_id, technician_id, inspection_date, result) > 1
UNION ALL
SELECT 'Illogical Due Dates', 'equipment', equipment_id
FROM equipment WHERE next_due_date < install_date
UNION ALL
SELECT 'Inspections With Invalid Technician', 'inspections', inspection_id
FROM inspections ANTI JOIN technicians USING (technician_id)
