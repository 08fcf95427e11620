WITH by_site AS (
    SELECT site_id, count(*) AS items, count_if(status = 'Compliant') AS compliant,
           count_if(status = 'Overdue') AS overdue
    FROM {equipment}
    GROUP BY site_id
), by_customer AS (
    SELECT customer_id, sum(items) AS items, sum(compliant) AS compliant, sum(overdue) AS overdue
    FROM by_site JOIN {sites} USING (site_id)
    GROUP BY customer_id
)
SELECT region, industry, sum(items) AS total_equipment, sum(compliant) AS compliant_count,
       sum(overdue) AS overdue_count,
       ((100 * sum(compliant))::DECIMAL(19) / sum(items))::DECIMAL(5, 1) AS compliance_pct
FROM by_customer JOIN {customers} USING (customer_id)
GROUP BY region, industry
