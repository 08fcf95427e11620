WITH items AS (
    SELECT equipment_id, site_id, equipment_type, install_date,
           max(inspection_date) FILTER (inspection_date <= DATE '2026-06-30') AS last_inspected
    FROM equipment LEFT JOIN inspections USING (equipment_id)
    WHERE site_id IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (install_date), coalesce(last_inspected, install_date) + 365 AS due_on,
       max(last_inspected) OVER (PARTITION BY site_id) AS last_site_visit
FROM items
QUALIFY last_site_visit > due_on
