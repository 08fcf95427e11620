SELECT ['both', 'technician', 'customer', 'total'][grouping(t.region, c.region) + 1] AS grain,
       t.region AS technician_region, c.region AS customer_region,
       avg(deficiencies_found) AS avg_deficiencies
FROM inspections
LEFT JOIN technicians t USING (technician_id)
LEFT JOIN equipment USING (equipment_id)
LEFT JOIN sites USING (site_id)
LEFT JOIN customers c USING (customer_id)
GROUP BY CUBE (t.region, c.region)
HAVING count(*) > 0
