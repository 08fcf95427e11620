WITH facts AS (
    SELECT site_id, true AS is_incident FROM incidents
    UNION ALL SELECT site_id, false FROM sites
)
SELECT CASE grouping(industry, province)
           WHEN 0 THEN 'industry+province' WHEN 1 THEN 'industry' ELSE 'total' END AS grain,
       industry, province,
       100 * nullif(count(*) FILTER (is_incident), 0) / nullif(count(*) FILTER (NOT is_incident), 0)
           AS incident_rate
FROM facts LEFT JOIN sites USING (site_id) LEFT JOIN customers USING (customer_id)
GROUP BY ROLLUP (industry, province)
HAVING count(*) > 0
