SELECT 'technicians' AS table_name, count(*) AS row_count FROM technicians
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'sites', count(*) FROM sites
UNION ALL SELECT 'equipment', count(*) FROM equipment
UNION ALL SELECT 'inspections', count(*) FROM inspections
UNION ALL SELECT 'incidents', count(*) FROM incidents
UNION ALL SELECT 'training_sessions', count(*) FROM training_sessions
