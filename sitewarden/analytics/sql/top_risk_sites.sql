WITH facts AS (
    SELECT site_id, 'item' AS kind, status FROM equipment
    UNION ALL SELECT site_id, 'incident', NULL FROM incidents
), scores AS (
    SELECT province, site_id, count(status) AS total_equipment,
           count(*) FILTER (status = 'Overdue') AS overdue_equipment,
           count(*) FILTER (kind = 'incident') AS incident_count,
           (60 * overdue_equipment + 2 * incident_count * greatest(total_equipment, 1))
               / greatest(total_equipment, 1) AS risk_score
    FROM facts JOIN sites USING (site_id)
    GROUP BY province, site_id
)
SELECT province,
       (row_number() OVER (PARTITION BY province ORDER BY risk_score DESC, site_id))::INTEGER
           AS risk_rank,
       * EXCLUDE (province)
FROM scores
WHERE risk_score > 0
QUALIFY risk_rank <= 10
