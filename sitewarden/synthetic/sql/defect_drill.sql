WITH visits AS (
    SELECT count(*) AS entries, count(*) FILTER (inspection_id % 100 = 0) AS copied
    FROM inspections
    GROUP BY equipment_id, technician_id, inspection_date, result
)
SELECT 'Orphaned Equipment (broken FK)' AS check_name,
       count(*) FILTER (equipment_id % 100 = 0) AS planted,
       count(*) FILTER (province IS NULL) AS issues_before,
       count(*) FILTER (province IS NULL OR equipment_id % 100 = 0) AS issues_after
FROM equipment LEFT JOIN sites USING (site_id)
UNION ALL
SELECT 'Customers Missing Name', count(*) FILTER (customer_id % 100 = 0) AS planted,
       count(*) FILTER (regexp_full_match(coalesce(customer_name, ''), ' *')) AS issues_before,
       issues_before + planted
FROM customers
UNION ALL
SELECT 'Duplicate Inspections', coalesce(sum(copied), 0)::BIGINT, count(*) FILTER (entries > 1),
       count(*) FILTER (entries + copied > 1)
FROM visits
