WITH facts AS (
    SELECT customer_id, site_id FROM sites
    UNION ALL BY NAME SELECT customer_id, status FROM equipment JOIN sites USING (site_id)
    UNION ALL BY NAME SELECT customer_id, deficiencies_found
        FROM inspections JOIN equipment USING (equipment_id) JOIN sites USING (site_id)
        WHERE inspection_date <= DATE '2026-06-30'
    UNION ALL BY NAME SELECT customer_id, incident_id FROM incidents JOIN sites USING (site_id)
        WHERE incident_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
)
SELECT customer_id, customer_name, count(site_id) AS site_count, count(status) AS total_equipment,
       count(deficiencies_found) AS inspection_count, count(incident_id) AS recent_incidents,
       coalesce(avg((status = 'Overdue')::INTEGER), 0) AS overdue_rate,
       coalesce(avg((deficiencies_found > 0)::INTEGER), 0) AS deficiency_rate,
       recent_incidents / greatest(recent_incidents + site_count, 1) AS incident_pressure,
       40 * overdue_rate + 30 * deficiency_rate + 30 * incident_pressure AS composite_risk_score
FROM customers LEFT JOIN facts USING (customer_id)
GROUP BY customer_id, customer_name
