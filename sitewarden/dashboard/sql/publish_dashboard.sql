WITH places AS (
    SELECT site_id, customer_id, region
    FROM sites JOIN customers USING (customer_id)
    WHERE industry IN ('Hospitals', 'Schools')
), items AS (
    FROM equipment JOIN places USING (site_id)
), events AS (
    FROM incidents JOIN places USING (site_id)
), visits AS (
    SELECT inspection_id, technicians.technician_id, result, deficiencies_found
    FROM inspections SEMI JOIN items USING (equipment_id)
    LEFT JOIN technicians ON inspections.technician_id = technicians.technician_id
), busiest AS (
    SELECT technician_id FROM visits WHERE technician_id IS NOT NULL
    GROUP BY technician_id ORDER BY count(*) DESC, technician_id LIMIT 1
), riskiest AS (
    SELECT customer_id, greatest(count(equipment_id), 1) AS divisor,
           (60 * count(*) FILTER (status = 'Overdue') + 2 * count(incident_id) * divisor) / divisor
               AS score
    FROM (FROM items UNION ALL BY NAME FROM events)
    GROUP BY customer_id ORDER BY score DESC, customer_id LIMIT 10
), points (visual, label, series, value) AS (
    SELECT 'cards', 'all', 'compliance_rate', avg((status = 'Compliant')::INTEGER) FROM items
    UNION ALL SELECT 'cards', 'all', 'overdue_count', count(*) FROM items WHERE status = 'Overdue'
    UNION ALL SELECT 'regions', region, status, count(*)
        FROM items WHERE status IN ('Compliant', 'Overdue') GROUP BY region, status
    UNION ALL SELECT 'technicians', coalesce(technician_id::VARCHAR, 'unknown'),
                     unnest(['inspections', 'avg_deficiencies']),
                     unnest([count(*), avg(deficiencies_found)])
        FROM visits GROUP BY technician_id
    UNION ALL SELECT 'drillthrough', inspection_id::VARCHAR, result, deficiencies_found
        FROM visits JOIN busiest USING (technician_id)
    UNION ALL SELECT 'incidents', strftime(incident_date, '%Y-%m') AS month, severity, count(*)
        FROM events GROUP BY month, severity
    UNION ALL SELECT 'top_risk', customer_id::VARCHAR, 'risk_score', score FROM riskiest
)
FROM points WHERE value <> 0 OR visual IN ('technicians', 'drillthrough')
