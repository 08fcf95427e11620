WITH merged AS (
    SELECT * FROM equipment ANTI JOIN equipment_updates USING (equipment_id)
    UNION ALL
    SELECT * EXCLUDE (update_id, changed_at, change_type)
    FROM equipment_updates
    QUALIFY change_type <> 'delete' AND row_number() OVER (
        PARTITION BY equipment_id ORDER BY changed_at DESC, update_id DESC) = 1
), counts AS (
    SELECT region, industry,
           count(*) AS total_equipment,
           count(*) FILTER (status = 'Compliant') AS compliant_count,
           count(*) FILTER (status = 'Overdue') AS overdue_count
    FROM merged JOIN sites USING (site_id) JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT *,
       ((2000 * compliant_count + total_equipment) // (2 * total_equipment) * 0.1)::DECIMAL(5, 1)
           AS compliance_pct
FROM counts
