SELECT 'inspections' AS table_name, count(*) AS row_count FROM inspections
