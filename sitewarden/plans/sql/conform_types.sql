WITH records AS (
    SELECT line_id,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS fields,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), nullif(f, '')) FOR f IN fields] AS raw,
           [regexp_extract(t, '^[+-]?[0-9]+$') FOR t IN raw] AS digits
    FROM csv_lines
    WHERE table_name = 'inspections' AND line_no <> 1
      AND len(fields) = 7 AND array_to_string(fields, ',') = line_text
)
SELECT line_id,
       try_cast(digits[1] AS BIGINT) AS inspection_id,
       try_cast(digits[2] AS BIGINT) AS equipment_id,
       try_cast(digits[3] AS BIGINT) AS technician_id,
       CASE WHEN length(raw[4]) = 10 AND try_cast(raw[4] AS DATE)::VARCHAR = raw[4]
            THEN try_cast(raw[4] AS DATE) END AS inspection_date,
       raw[5] AS result,
       if(raw[6] <> '', try_cast(digits[6] AS INTEGER), 0) AS deficiencies_found,
       raw[7] AS notes,
       concat_ws(',',
           if(raw[1] <> '' AND inspection_id IS NULL, 'inspection_id', NULL),
           if(raw[2] <> '' AND equipment_id IS NULL, 'equipment_id', NULL),
           if(raw[3] <> '' AND technician_id IS NULL, 'technician_id', NULL),
           if(raw[4] <> '' AND inspection_date IS NULL, 'inspection_date', NULL),
           if(deficiencies_found IS NULL, 'deficiencies_found', NULL)) AS bad_columns
FROM records
