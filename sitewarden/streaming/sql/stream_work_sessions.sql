WITH reports AS (
    SELECT *, recorded_at > lag(recorded_at) OVER (PARTITION BY technician_id ORDER BY recorded_at)
                  + INTERVAL 60 MINUTE AS after_break
    FROM (SELECT DISTINCT * FROM inspection_uploads WHERE technician_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY technician_id ORDER BY recorded_at)
                  AS session_no
    FROM reports
)
SELECT technician_id, min(recorded_at) AS session_start, max(recorded_at) AS session_end,
       count(*) AS report_count, count(*) FILTER (result = 'Fail') AS failed_count
FROM numbered
GROUP BY technician_id, session_no
