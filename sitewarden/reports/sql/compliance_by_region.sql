WITH counts AS (
    SELECT region, industry,
           count(*) AS total_equipment,
           count(*) FILTER (status = 'Compliant') AS compliant_count,
           count(*) FILTER (status = 'Overdue') AS overdue_count
    FROM equipment JOIN sites USING (site_id) JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT *,
       ((2000 * compliant_count + total_equipment) // (2 * total_equipment) * 0.1)::DECIMAL(5, 1)
           AS compliance_pct
FROM counts
