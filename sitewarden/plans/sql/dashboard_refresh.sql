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
), loaded AS (
    SELECT table_name, record[1] AS id, record[2] AS parent, record FROM ids WHERE loads
), at_sites AS (
    SELECT s.*, c.record[3] AS industry
    FROM loaded s LEFT JOIN loaded c ON c.table_name = 'customers' AND c.id = s.parent
    WHERE s.table_name = 'sites'
), below_sites AS (
    SELECT f.*, industry
    FROM loaded f LEFT JOIN at_sites s ON s.id = f.parent
    WHERE f.table_name IN ('equipment', 'incidents')
), below_items AS (
    SELECT i.*, industry
    FROM loaded i LEFT JOIN below_sites e ON e.table_name = 'equipment' AND e.id = i.parent
    WHERE i.table_name = 'inspections'
), counts AS (
    SELECT industry,
           sum(1) FILTER (table_name = 'sites') AS site_count,
           sum(1) FILTER (table_name = 'incidents') AS incident_count,
           sum(1) FILTER (table_name = 'equipment') AS items,
           sum(1) FILTER (table_name = 'equipment' AND record[7] = 'Compliant') AS compliant,
           sum(1) FILTER (table_name = 'equipment' AND record[7] = 'Overdue') AS overdue,
           avg(coalesce(try_cast(record[6] AS INTEGER), 0)) FILTER (table_name = 'inspections')
               AS avg_deficiencies
    FROM (FROM at_sites UNION ALL FROM below_sites UNION ALL FROM below_items)
    GROUP BY ALL
)
SELECT industry, compliant / items AS compliance_rate, overdue::BIGINT AS overdue_count,
       avg_deficiencies, 100 * incident_count / site_count AS incident_rate,
       list_sum([60 * overdue / items, 2 * incident_count]) AS risk_score
FROM counts
