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
)
SELECT table_name,
       coalesce(line_count, 0) AS data_lines,
       data_lines - coalesce(well_formed, 0) AS malformed_lines,
       coalesce(conflicts, 0) AS conflict_lines,
       coalesce(repeats, 0) AS repeat_lines,
       coalesce(loaded, 0) AS loaded_rows
FROM layouts
LEFT JOIN (SELECT table_name, count(*) AS line_count FROM lines GROUP BY ALL) USING (table_name)
LEFT JOIN (
    SELECT table_name, sum(holders)::BIGINT AS well_formed,
           (sum(holders) FILTER (NOT loads))::BIGINT AS conflicts,
           (sum(holders - 1) FILTER (loads))::BIGINT AS repeats,
           count(*) FILTER (loads) AS loaded
    FROM ids
    GROUP BY ALL
) USING (table_name)
