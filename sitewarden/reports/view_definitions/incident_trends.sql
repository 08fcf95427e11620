WITH by_site AS (
    SELECT site_id, substring_index(incident_date::STRING, '-', 2) AS incident_month, severity,
           count(*) AS incidents
    FROM {incidents}
    GROUP BY ALL
), by_customer AS (
    SELECT customer_id, incident_month, severity, sum(incidents) AS incidents
    FROM by_site JOIN {sites} USING (site_id)
    GROUP BY ALL
)
SELECT incident_month, industry, severity, sum(incidents) AS incident_count
FROM by_customer JOIN {customers} USING (customer_id)
GROUP BY ALL
