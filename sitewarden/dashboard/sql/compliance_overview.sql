WITH items AS (
    SELECT industry, region, status
    FROM equipment LEFT JOIN sites USING (site_id) LEFT JOIN customers USING (customer_id)
), pages AS (
    SELECT * FROM items WHERE industry IS NOT NULL
    UNION ALL SELECT NULL, region, status FROM items
), visuals AS (
    SELECT 'bar' AS visual, * FROM pages
    UNION ALL SELECT 'cards', industry, NULL, status FROM pages
    UNION ALL SELECT 'cards', NULL, NULL, NULL
)
SELECT visual, industry, region,
       nullif(count(*) FILTER (status = 'Compliant'), 0) AS compliant_count,
       nullif(count(*) FILTER (status = 'Overdue'), 0) AS overdue_count,
       compliant_count / count(status) AS compliance_rate
FROM visuals
GROUP BY visual, industry, region
