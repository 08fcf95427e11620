WITH names (table_name) AS (
    VALUES ('technicians'), ('customers'), ('sites'), ('equipment'), ('inspections'),
           ('incidents'), ('training_sessions')
), entries AS (
    SELECT 'technicians' AS table_name, technician_id AS id, true AS is_stored FROM technicians
    UNION ALL SELECT 'customers', customer_id, true FROM customers
    UNION ALL SELECT 'sites', site_id, true FROM sites
    UNION ALL SELECT 'equipment', equipment_id, true FROM equipment
    UNION ALL SELECT 'inspections', inspection_id, true FROM inspections
    UNION ALL SELECT 'incidents', incident_id, true FROM incidents
    UNION ALL SELECT 'training_sessions', session_id, true FROM training_sessions
    UNION ALL
    SELECT table_name,
           try_cast(regexp_extract(split_part(line_text, ',', 1), '^[0-9]{1,18}$') AS BIGINT), false
    FROM csv_lines
    WHERE line_no <> 1 AND line_text <> ''
), ids AS (
    SELECT table_name, id, count(*) AS n, count(DISTINCT is_stored) AS kinds
    FROM entries
    GROUP BY ALL
)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS entries,
       coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS unusable_keys,
       count(id) FILTER (n > 1) AS repeated_keys,
       coalesce(sum(n - 1) FILTER (id IS NOT NULL), 0)::BIGINT AS surplus_entries,
       count(id) FILTER (kinds = 2) AS clashing_keys
FROM names LEFT JOIN ids USING (table_name)
GROUP BY ALL
