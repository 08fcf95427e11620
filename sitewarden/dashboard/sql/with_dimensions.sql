SELECT inspection_id, inspection_date, result, deficiencies_found, equipment_type, site_name,
       province, customer_name, industry, c.region AS customer_region,
       full_name AS technician_name, t.region AS technician_region
FROM inspections
LEFT JOIN equipment USING (equipment_id)
LEFT JOIN sites USING (site_id)
LEFT JOIN customers c USING (customer_id)
LEFT JOIN technicians t USING (technician_id)
