WITH c AS (SELECT * FROM customers WHERE industry IN ('Hospitals', 'Schools')),
     s AS (SELECT * FROM sites SEMI JOIN c USING (customer_id)),
     e AS (SELECT * FROM equipment SEMI JOIN s USING (site_id))
SELECT 'technicians' AS table_name, technician_id AS row_id FROM technicians
UNION ALL SELECT 'customers', customer_id FROM c
UNION ALL SELECT 'sites', site_id FROM s
UNION ALL SELECT 'equipment', equipment_id FROM e
UNION ALL SELECT 'inspections', inspection_id FROM inspections SEMI JOIN e USING (equipment_id)
UNION ALL SELECT 'incidents', incident_id FROM incidents SEMI JOIN s USING (site_id)
UNION ALL SELECT 'training_sessions', session_id
          FROM training_sessions SEMI JOIN c USING (customer_id)
