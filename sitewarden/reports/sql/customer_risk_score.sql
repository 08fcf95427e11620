WITH facts AS (
    SELECT site_id, 'item' AS kind, status FROM equipment
    UNION ALL SELECT site_id, 'incident', NULL FROM incidents
), counts AS (
    SELECT customer_id, customer_name, region, industry,
           count(*) FILTER (status = 'Overdue') AS overdue_equipment,
           count(*) FILTER (kind = 'item') AS total_equipment,
           count(*) FILTER (kind = 'incident') AS incident_count
    FROM customers LEFT JOIN sites USING (customer_id) LEFT JOIN facts USING (site_id)
    WHERE trim(customer_name, ' ') <> ''
    GROUP BY ALL
)
SELECT *,
       ((1200 * overdue_equipment + total_equipment) // nullif(2 * total_equipment, 0) * 0.1
           + 2 * incident_count)::DECIMAL(12, 1) AS risk_score
FROM counts
