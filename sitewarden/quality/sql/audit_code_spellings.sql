WITH codes AS (
    SELECT 'technicians' AS table_name, region, certification_level FROM technicians
    UNION ALL BY NAME SELECT 'customers' AS table_name, industry, region, contract_type
                      FROM customers
    UNION ALL BY NAME SELECT 'sites' AS table_name, province FROM sites
    UNION ALL BY NAME SELECT 'equipment' AS table_name, equipment_type, status FROM equipment
    UNION ALL BY NAME SELECT 'inspections' AS table_name, result FROM inspections
    UNION ALL BY NAME SELECT 'incidents' AS table_name, incident_type, severity FROM incidents
    UNION ALL BY NAME SELECT 'training_sessions' AS table_name, training_type FROM training_sessions
), counts AS (
    SELECT table_name, column_name, spelling, count(*) AS row_count
    FROM (UNPIVOT codes ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE spelling)
    GROUP BY ALL
)
SELECT table_name, column_name, spelling,
       first_value(spelling) OVER (
           PARTITION BY table_name, column_name, lower(trim(spelling, ' '))
           ORDER BY row_count DESC, spelling
       ) AS usual_spelling,
       row_count
FROM counts
QUALIFY spelling <> usual_spelling
