-- A table's column types: k is a 64-bit key, n a 32-bit count, r a rate, d a date and t text.
WITH layouts (table_name, kinds) AS (
    VALUES ('technicians', 'ktttd'), ('customers', 'ktttt'), ('sites', 'kktt'),
           ('equipment', 'kktdddt'), ('inspections', 'kkkdtnt'), ('incidents', 'kkdttt'),
           ('training_sessions', 'kktdnr')
), lines AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS fields
    FROM csv_lines JOIN layouts USING (table_name)
    WHERE line_no <> 1 AND line_text <> ''
), cells AS (
    SELECT line_id, table_name, kinds,
           unnest(fields) AS field, generate_subscripts(fields, 1) AS nth
    FROM lines
    WHERE len(fields) = length(kinds) AND array_to_string(fields, ',') = line_text
), typed AS (
    SELECT *, if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, '')) AS raw,
           CASE WHEN kinds[nth] = 't' THEN raw
                WHEN kinds[nth] = 'k' AND regexp_full_match(raw, '[+-]?[0-9]+')
                    THEN try_cast(raw AS BIGINT)::VARCHAR
                WHEN kinds[nth] = 'n' AND regexp_full_match(raw, '[+-]?[0-9]+')
                    THEN try_cast(raw AS INTEGER)::VARCHAR
                WHEN kinds[nth] = 'r' AND regexp_full_match(raw, '[+-]?(\d+\.?|\d*\.\d{1,3}0*)')
                    THEN try_cast(raw AS DECIMAL(4, 3))::VARCHAR
                WHEN kinds[nth] = 'd' AND length(raw) = 10 AND try_cast(raw AS DATE)::VARCHAR = raw
                    THEN raw END AS parsed
    FROM cells
), records AS (
    SELECT table_name, list(parsed ORDER BY nth) AS record
    FROM typed
    GROUP BY line_id, table_name
    HAVING bool_and(parsed IS NOT NULL OR nth > 1 AND coalesce(raw, '') = '')
), ids AS (
    SELECT table_name, count(*) AS holders, count(DISTINCT record) = 1 AS loads,
           any_value(record) AS record
    FROM records
    GROUP BY table_name, records.record[1]
), complete AS (
    -- Only an item's last inspection, a deficiency count, notes and a root cause may be null.
    SELECT table_name, record[1]::BIGINT AS branch_id, try_cast(record[2] AS BIGINT) AS parent_id,
           try_cast(record[3] AS BIGINT) AS technician_id,
           CASE table_name WHEN 'equipment' THEN record[:4] || record[6:]
                WHEN 'inspections' THEN record[:5] WHEN 'incidents' THEN record[:5]
                ELSE record END AS required
    FROM ids
    WHERE loads AND list_count(required) = len(required)
), new_technicians AS (
    SELECT r.table_name, r.branch_id,
           (SELECT coalesce(max(technician_id), 0) FROM technicians)
               + row_number() OVER (ORDER BY r.branch_id) AS new_id,
           NULL::BIGINT AS new_parent_id, NULL::BIGINT AS new_technician_id
    FROM complete AS r
    WHERE r.table_name = 'technicians'
), new_customers AS (
    SELECT r.table_name, r.branch_id,
           (SELECT coalesce(max(customer_id), 0) FROM customers)
               + row_number() OVER (ORDER BY r.branch_id) AS new_id,
           NULL::BIGINT AS new_parent_id, NULL::BIGINT AS new_technician_id
    FROM complete AS r
    WHERE r.table_name = 'customers'
), new_sites AS (
    SELECT r.table_name, r.branch_id,
           (SELECT coalesce(max(site_id), 0) FROM sites)
               + row_number() OVER (ORDER BY r.branch_id) AS new_id,
           p0.new_id AS new_parent_id, NULL::BIGINT AS new_technician_id
    FROM complete AS r
    JOIN new_customers AS p0 ON p0.branch_id = r.parent_id
    WHERE r.table_name = 'sites'
), new_sessions AS (
    SELECT r.table_name, r.branch_id,
           (SELECT coalesce(max(session_id), 0) FROM training_sessions)
               + row_number() OVER (ORDER BY r.branch_id) AS new_id,
           p0.new_id AS new_parent_id, NULL::BIGINT AS new_technician_id
    FROM complete AS r
    JOIN new_customers AS p0 ON p0.branch_id = r.parent_id
    WHERE r.table_name = 'training_sessions'
), new_items AS (
    SELECT r.table_name, r.branch_id,
           (SELECT coalesce(max(equipment_id), 0) FROM equipment)
               + row_number() OVER (ORDER BY r.branch_id) AS new_id,
           p0.new_id AS new_parent_id, NULL::BIGINT AS new_technician_id
    FROM complete AS r
    JOIN new_sites AS p0 ON p0.branch_id = r.parent_id
    WHERE r.table_name = 'equipment'
), new_incidents AS (
    SELECT r.table_name, r.branch_id,
           (SELECT coalesce(max(incident_id), 0) FROM incidents)
               + row_number() OVER (ORDER BY r.branch_id) AS new_id,
           p0.new_id AS new_parent_id, NULL::BIGINT AS new_technician_id
    FROM complete AS r
    JOIN new_sites AS p0 ON p0.branch_id = r.parent_id
    WHERE r.table_name = 'incidents'
), new_inspections AS (
    SELECT r.table_name, r.branch_id,
           (SELECT coalesce(max(inspection_id), 0) FROM inspections)
               + row_number() OVER (ORDER BY r.branch_id) AS new_id,
           p0.new_id AS new_parent_id, p1.new_id AS new_technician_id
    FROM complete AS r
    JOIN new_items AS p0 ON p0.branch_id = r.parent_id
    JOIN new_technicians AS p1 ON p1.branch_id = r.technician_id
    WHERE r.table_name = 'inspections'
)
FROM new_technicians
UNION ALL FROM new_customers
UNION ALL FROM new_sites
UNION ALL FROM new_sessions
UNION ALL FROM new_items
UNION ALL FROM new_incidents
UNION ALL FROM new_inspections
