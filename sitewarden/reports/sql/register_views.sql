WITH facts AS (
    SELECT customer_id, 'item' AS kind, status FROM equipment JOIN sites USING (site_id)
    UNION ALL SELECT customer_id, 'incident', NULL FROM incidents JOIN sites USING (site_id)
    UNION ALL SELECT customer_id, 'session', NULL FROM training_sessions
    UNION ALL SELECT customer_id, 'scored', NULL FROM customers WHERE trim(customer_name, ' ') <> ''
)
SELECT industry,
       count(*) FILTER (kind = 'item') AS total_equipment,
       count(*) FILTER (status = 'Overdue') AS overdue_count,
       count(*) FILTER (kind = 'incident') AS incident_count,
       count(*) FILTER (kind = 'session') AS sessions_delivered,
       count(*) FILTER (kind = 'scored') AS scored_customers
FROM facts JOIN customers USING (customer_id)
GROUP BY ALL
