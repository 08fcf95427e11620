WITH linked AS (SELECT * FROM sites JOIN customers USING (customer_id))
SELECT 'check' AS stage, 'orphaned_equipment' AS name, count(*) AS amount
FROM equipment ANTI JOIN sites USING (site_id)
UNION ALL SELECT 'check', 'missing_names', count(*)
FROM customers WHERE regexp_full_match(coalesce(customer_name, ''), ' *')
UNION ALL SELECT 'check', 'duplicate_inspections', count(*)
FROM (
    FROM inspections
    QUALIFY row_number() OVER (
        PARTITION BY equipment_id, technician_id, inspection_date, result) = 2
)
UNION ALL SELECT 'check', 'illogical_due_dates', count(*)
FROM equipment WHERE next_due_date < install_date
UNION ALL SELECT 'check', 'invalid_technician', count(*)
FROM inspections ANTI JOIN technicians USING (technician_id)
UNION ALL SELECT 'view', 'compliance_by_region', count(DISTINCT (region, industry))
FROM equipment JOIN linked USING (site_id)
UNION ALL SELECT 'view', 'overdue_equipment', count(*)
FROM equipment JOIN linked USING (site_id) WHERE status = 'Overdue'
UNION ALL SELECT 'view', 'technician_performance', count(*)
FROM technicians SEMI JOIN inspections USING (technician_id)
UNION ALL SELECT 'view', 'incident_trends',
                 count(DISTINCT (last_day(incident_date), industry, severity))
FROM incidents JOIN linked USING (site_id)
UNION ALL SELECT 'view', 'customer_risk_score', count(*)
FROM customers WHERE trim(customer_name, ' ') <> ''
UNION ALL SELECT 'view', 'training_summary', count(DISTINCT (customer_name, industry))
FROM training_sessions JOIN customers USING (customer_id)
