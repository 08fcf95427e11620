WITH verdicts AS (
    SELECT equipment_id, inspection_date, bool_or(result = 'Fail') AS failed
    FROM inspections
    GROUP BY ALL
), site_days AS (
    SELECT d.site_id, incident_date, count(e.equipment_id) AS items_installed,
           count(*) FILTER (coalesce(inspection_date, install_date) + 365 < incident_date)
               AS items_overdue,
           count(*) FILTER (failed) AS items_failed
    FROM (SELECT DISTINCT site_id, incident_date FROM incidents SEMI JOIN sites USING (site_id)) d
    LEFT JOIN equipment e ON e.site_id = d.site_id AND install_date <= incident_date
    ASOF LEFT JOIN verdicts v
        ON e.equipment_id = v.equipment_id AND incident_date >= inspection_date
    GROUP BY ALL
)
SELECT incident_id, items_installed, items_overdue, items_failed
FROM incidents JOIN site_days USING (site_id, incident_date)
