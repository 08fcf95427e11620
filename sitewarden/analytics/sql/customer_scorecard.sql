WITH facts AS (
    SELECT customer_id, site_id FROM sites
    UNION ALL BY NAME SELECT customer_id, status FROM equipment JOIN sites USING (site_id)
    UNION ALL BY NAME SELECT customer_id, deficiencies_found
        FROM inspections JOIN equipment USING (equipment_id) JOIN sites USING (site_id)
    UNION ALL BY NAME SELECT customer_id, incident_id FROM incidents JOIN sites USING (site_id)
    UNION ALL BY NAME SELECT customer_id, pass_rate FROM training_sessions
)
SELECT customer_id, count(site_id) AS site_count, count(status) AS total_equipment,
       count(*) FILTER (status = 'Overdue') AS overdue_count,
       count(deficiencies_found) AS inspection_count, count(incident_id) AS incident_count,
       count(pass_rate) AS sessions_delivered,
       avg((status = 'Compliant')::INTEGER) AS compliance_rate,
       avg(deficiencies_found) AS avg_deficiencies,
       100 * incident_count / nullif(site_count, 0) AS incident_rate,
       avg(pass_rate) AS avg_pass_rate
FROM customers LEFT JOIN facts USING (customer_id)
GROUP BY customer_id
