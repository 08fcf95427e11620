WITH cells AS (
    SELECT 'technicians' AS table_name, *
    FROM (UNPIVOT (SELECT coalesce(list(length(COLUMNS(*)::VARCHAR)), []) FROM technicians)
          ON COLUMNS(*))
    UNION ALL SELECT 'customers', *
    FROM (UNPIVOT (SELECT coalesce(list(length(COLUMNS(*)::VARCHAR)), []) FROM customers)
          ON COLUMNS(*))
    UNION ALL SELECT 'sites', *
    FROM (UNPIVOT (SELECT coalesce(list(length(COLUMNS(*)::VARCHAR)), []) FROM sites)
          ON COLUMNS(*))
    UNION ALL SELECT 'equipment', *
    FROM (UNPIVOT (SELECT coalesce(list(length(COLUMNS(*)::VARCHAR)), []) FROM equipment)
          ON COLUMNS(*))
    UNION ALL SELECT 'inspections', *
    FROM (UNPIVOT (SELECT coalesce(list(length(COLUMNS(*)::VARCHAR)), []) FROM inspections)
          ON COLUMNS(*))
    UNION ALL SELECT 'incidents', *
    FROM (UNPIVOT (SELECT coalesce(list(length(COLUMNS(*)::VARCHAR)), []) FROM incidents)
          ON COLUMNS(*))
    UNION ALL SELECT 'training_sessions', *
    FROM (UNPIVOT (SELECT coalesce(list(length(COLUMNS(*)::VARCHAR)), []) FROM training_sessions)
          ON COLUMNS(*))
), lengths AS (
    SELECT table_name, name AS column_name, value AS lengths FROM cells
)
SELECT table_name, column_name,
       CASE WHEN column_name IN ('status', 'severity') THEN 20
            WHEN column_name IN ('certification_level', 'contract_type', 'result') THEN 30
            WHEN column_name IN ('region', 'industry', 'province') THEN 50
            WHEN column_name IN ('equipment_type', 'incident_type', 'training_type') THEN 50
            WHEN column_name = 'full_name' THEN 100
            WHEN column_name = 'customer_name' THEN 150
            WHEN column_name = 'site_name' THEN 200
            WHEN column_name = 'root_cause' THEN 300
            WHEN column_name = 'notes' THEN 500 END AS max_length,
       if(column_name IN ('last_inspection_date', 'notes', 'root_cause'), 0,
          len([n FOR n IN lengths IF n IS NULL])) AS null_violations,
       len([n FOR n IN lengths IF n > max_length]) AS length_violations
FROM lengths
