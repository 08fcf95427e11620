WITH intervals AS (
    SELECT equipment_id, inspection_date - lag(inspection_date) OVER (
               PARTITION BY equipment_id ORDER BY inspection_date) AS gap
    FROM (SELECT DISTINCT equipment_id, inspection_date FROM inspections)
)
SELECT contract_type, equipment_type, count(*) AS interval_count,
       count(*) FILTER (gap > 365) AS late_count, avg(gap) AS mean_days,
       median(gap) AS median_days, max(gap) AS max_days
FROM intervals
JOIN equipment USING (equipment_id) JOIN sites USING (site_id) JOIN customers USING (customer_id)
WHERE gap IS NOT NULL
GROUP BY ALL
