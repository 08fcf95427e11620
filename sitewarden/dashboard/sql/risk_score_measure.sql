WITH facts AS (
    SELECT site_id, 'item' AS kind, status FROM equipment
    UNION ALL SELECT site_id, 'incident', NULL FROM incidents
)
SELECT CASE grouping(c.region, c.customer_id, s.site_id)
           WHEN 0 THEN 'site' WHEN 1 THEN 'customer' WHEN 3 THEN 'region' ELSE 'total' END AS grain,
       c.region, c.customer_id, s.site_id,
       nullif(60 * count(*) FILTER (status = 'Overdue') / greatest(count(status), 1)
           + 2 * count(*) FILTER (kind = 'incident'), 0) AS risk_score
FROM facts
LEFT JOIN sites s ON s.site_id = facts.site_id
LEFT JOIN customers c ON c.customer_id = s.customer_id
GROUP BY ROLLUP (c.region, c.customer_id, s.site_id)
HAVING count(*) > 0
