WITH linked AS (
    SELECT * FROM sites JOIN customers USING (customer_id)
), views (view_name, row_count, control_total) AS (
    SELECT 'compliance_by_region', count(DISTINCT (region, industry)), count(*)
    FROM equipment JOIN linked USING (site_id)
    UNION ALL
    SELECT 'overdue_equipment', count(*), sum(DATE '2026-06-30' - next_due_date)
    FROM equipment JOIN linked USING (site_id) WHERE status = 'Overdue'
    UNION ALL
    SELECT 'technician_performance', count(DISTINCT technician_id), sum(deficiencies_found)
    FROM inspections JOIN technicians USING (technician_id)
    UNION ALL
    SELECT 'incident_trends',
           count(DISTINCT (last_day(incident_date), industry, severity)), count(*)
    FROM incidents JOIN linked USING (site_id)
    UNION ALL
    SELECT 'customer_risk_score', count(DISTINCT customer_id), count(equipment_id)
    FROM customers LEFT JOIN sites USING (customer_id) LEFT JOIN equipment USING (site_id)
    WHERE trim(customer_name, ' ') <> ''
    UNION ALL
    SELECT 'training_summary', count(DISTINCT (customer_name, industry)), sum(attendee_count)
    FROM training_sessions JOIN customers USING (customer_id)
)
SELECT view_name, row_count, coalesce(control_total, 0)::BIGINT AS control_total FROM views
