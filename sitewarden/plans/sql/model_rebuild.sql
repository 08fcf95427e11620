SELECT 'equipment' AS table_name, count(*) AS row_count,
       count(*) FILTER (coalesce(last_inspection_date, install_date) + 365 < DATE '2026-06-30')
           AS overdue_rows
FROM equipment
UNION ALL SELECT 'technicians', count(*), NULL FROM technicians
UNION ALL SELECT 'customers', count(*), NULL FROM customers
UNION ALL SELECT 'sites', count(*), NULL FROM sites
UNION ALL SELECT 'inspections', count(*), NULL FROM inspections
UNION ALL SELECT 'incidents', count(*), NULL FROM incidents
UNION ALL SELECT 'training_sessions', count(*), NULL FROM training_sessions
