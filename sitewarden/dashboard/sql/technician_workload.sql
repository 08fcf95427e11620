WITH entries AS (
    SELECT industry, t.technician_id, full_name, deficiencies_found
    FROM inspections i
    LEFT JOIN technicians t ON t.technician_id = i.technician_id
    LEFT JOIN equipment USING (equipment_id)
    LEFT JOIN sites USING (site_id)
    LEFT JOIN customers USING (customer_id)
), pages AS (
    SELECT * FROM entries WHERE industry IS NOT NULL
    UNION ALL SELECT * REPLACE (NULL AS industry) FROM entries
)
SELECT industry, technician_id, full_name, count(*) AS inspections_completed,
       avg(deficiencies_found) AS avg_deficiencies
FROM pages
GROUP BY ALL
