WITH regions AS (
    SELECT site_id, region FROM sites JOIN customers USING (customer_id)
), whole AS (
    SELECT region AS whole_region, nullif(count(*) FILTER (status = 'Overdue'), 0) AS overdue_count,
           nullif(count(*) FILTER (status = 'Compliant'), 0) AS compliant,
           count(incident_id) AS incidents
    FROM (FROM equipment UNION ALL BY NAME FROM incidents) LEFT JOIN regions USING (site_id)
    GROUP BY region
), slices AS (
    SELECT region, status, count(*) AS item_count
    FROM equipment LEFT JOIN regions USING (site_id)
    GROUP BY GROUPING SETS ((region, status), (region))
)
SELECT region, status, item_count, overdue_count, compliant / item_count AS compliance_rate,
       coalesce(60 * overdue_count / item_count + 2 * incidents, nullif(2 * incidents, 0))
           AS risk_score
FROM slices JOIN whole ON region IS NOT DISTINCT FROM whole_region
