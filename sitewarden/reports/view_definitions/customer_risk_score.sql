WITH by_site (site_id, overdue, items, incidents) AS (
    SELECT site_id, count_if(status = 'Overdue'), count(*), 0 FROM {equipment} GROUP BY site_id
    UNION ALL
    SELECT site_id, 0, 0, count(*) FROM {incidents} GROUP BY site_id
), by_customer AS (
    SELECT customer_id, sum(overdue) AS overdue, sum(items) AS items, sum(incidents) AS incidents
    FROM by_site JOIN {sites} USING (site_id)
    GROUP BY customer_id
)
SELECT customer_id, customer_name, region, industry, coalesce(overdue, 0) AS overdue_equipment,
       coalesce(items, 0) AS total_equipment, coalesce(incidents, 0) AS incident_count,
       (try_divide((60 * overdue)::DECIMAL(19), items)::DECIMAL(12, 1) + 2 * incidents)
           ::DECIMAL(12, 1) AS risk_score
FROM {customers} LEFT JOIN by_customer USING (customer_id)
WHERE trim(customer_name) <> ''
