WITH merged AS (
    SELECT * FROM equipment ANTI JOIN equipment_updates USING (equipment_id)
    UNION ALL
    SELECT * EXCLUDE (update_id, changed_at, change_type)
    FROM equipment_updates
    QUALIFY change_type <> 'delete' AND row_number() OVER (
        PARTITION BY equipment_id ORDER BY changed_at DESC, update_id DESC) = 1
), facts AS (
    SELECT site_id, 'old' AS kind, status FROM equipment
    UNION ALL SELECT site_id, 'new', status FROM merged
    UNION ALL SELECT site_id, 'incident', NULL FROM incidents
), counts AS (
    SELECT customer_id,
           count(*) FILTER (kind = 'old') AS old_items,
           count(*) FILTER (kind = 'old' AND status = 'Overdue') AS old_overdue,
           count(*) FILTER (kind = 'new') AS new_items,
           count(*) FILTER (kind = 'new' AND status = 'Overdue') AS new_overdue,
           count(*) FILTER (kind = 'incident') AS incident_count
    FROM facts JOIN sites USING (site_id) JOIN customers USING (customer_id)
    WHERE trim(customer_name, ' ') <> ''
    GROUP BY ALL
)
SELECT customer_id, new_items AS total_equipment, new_overdue AS overdue_equipment,
       ((1200 * old_overdue + old_items) // nullif(2 * old_items, 0) * 0.1
           + 2 * incident_count)::DECIMAL(12, 1) AS old_risk_score,
       ((1200 * new_overdue + new_items) // nullif(2 * new_items, 0) * 0.1
           + 2 * incident_count)::DECIMAL(12, 1) AS new_risk_score
FROM counts
WHERE old_items <> new_items OR old_overdue <> new_overdue
