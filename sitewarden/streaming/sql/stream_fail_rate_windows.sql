WITH entries AS (
    SELECT inspection_date - unnest(range(7))::INTEGER AS window_start, equipment_type, result
    FROM inspections JOIN equipment USING (equipment_id)
)
SELECT window_start, equipment_type, count(*) AS inspection_count,
       count(*) FILTER (result = 'Fail') AS failed_inspections,
       failed_inspections / inspection_count AS fail_rate
FROM entries
GROUP BY window_start, equipment_type
