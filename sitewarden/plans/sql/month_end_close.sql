WITH latest AS (
    FROM equipment_updates QUALIFY 1 = row_number()
        OVER (PARTITION BY equipment_id ORDER BY changed_at DESC, update_id DESC)
), items AS (
    FROM equipment ANTI JOIN latest USING (equipment_id)
    UNION ALL BY NAME FROM latest WHERE change_type <> 'delete'
), valid AS (
    SELECT equipment_id, technician_id, inspection_date, result,
           arg_min(coalesce(deficiencies_found, 0), upload_id) AS found
    FROM inspection_uploads
    SEMI JOIN items USING (equipment_id) SEMI JOIN technicians USING (technician_id)
    WHERE result IS NOT NULL AND inspection_date <= DATE '2026-06-30'
    GROUP BY ALL
), reported AS (
    SELECT equipment_id, max(inspection_date) AS reported_on FROM valid GROUP BY ALL
), appended AS (
    SELECT equipment_id, count(*) AS added, sum(found) AS found
    FROM valid ANTI JOIN inspections USING (equipment_id, technician_id, inspection_date, result)
    GROUP BY ALL
)
SELECT region, industry, count(*) AS total_equipment,
       count(*) FILTER (
           coalesce(greatest(last_inspection_date, reported_on), install_date) + 365
               < DATE '2026-06-30'
       ) AS overdue_count,
       coalesce(sum(added), 0)::BIGINT AS appended_inspections,
       coalesce(sum(found), 0)::BIGINT AS deficiencies_found
FROM items
LEFT JOIN reported USING (equipment_id)
LEFT JOIN appended USING (equipment_id)
LEFT JOIN (FROM sites JOIN customers USING (customer_id)) USING (site_id)
GROUP BY region, industry
