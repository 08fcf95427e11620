WITH records AS (
    SELECT regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS fields,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), nullif(f, '')) FOR f IN fields] AS raw,
           [regexp_extract(t, '^[+-]?[0-9]+$') FOR t IN raw] AS digits
    FROM csv_lines
    WHERE table_name = 'training_sessions' AND line_no <> 1
      AND len(fields) = 6 AND array_to_string(fields, ',') = line_text
)
SELECT try_cast(digits[1] AS BIGINT) AS session_id,
       try_cast(digits[2] AS BIGINT) AS customer_id,
       raw[3] AS training_type,
       CASE WHEN length(raw[4]) = 10 AND try_cast(raw[4] AS DATE)::VARCHAR = raw[4]
            THEN try_cast(raw[4] AS DATE) END AS session_date,
       try_cast(digits[5] AS INTEGER) AS attendee_count,
       try_cast(regexp_extract(raw[6], '^[+-]?(\d+\.?|\d*\.\d{1,3}0*)$') AS DECIMAL(4, 3))
           AS pass_rate
FROM records
WHERE (session_id IS NOT NULL OR coalesce(raw[1], '') = '')
  AND (customer_id IS NOT NULL OR coalesce(raw[2], '') = '')
  AND (session_date IS NOT NULL OR coalesce(raw[4], '') = '')
  AND (attendee_count IS NOT NULL OR coalesce(raw[5], '') = '')
  AND (pass_rate IS NOT NULL OR coalesce(raw[6], '') = '')
