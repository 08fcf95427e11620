WITH relationships (child_table, key_column, parent_table) AS (
    VALUES ('sites', 'customer_id', 'customers'),
           ('equipment', 'site_id', 'sites'),
           ('inspections', 'equipment_id', 'equipment'),
           ('inspections', 'technician_id', 'technicians'),
           ('incidents', 'site_id', 'sites'),
           ('training_sessions', 'customer_id', 'customers')
), children (child_table, parent_table, id) AS (
    SELECT 'sites', 'customers', customer_id FROM sites
    UNION ALL SELECT 'equipment', 'sites', site_id FROM equipment
    UNION ALL SELECT 'inspections', 'equipment', equipment_id FROM inspections
    UNION ALL SELECT 'inspections', 'technicians', technician_id FROM inspections
    UNION ALL SELECT 'incidents', 'sites', site_id FROM incidents
    UNION ALL SELECT 'training_sessions', 'customers', customer_id FROM training_sessions
), parents (parent_table, id) AS (
    SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'sites', site_id FROM sites
    UNION ALL SELECT 'equipment', equipment_id FROM equipment
    UNION ALL SELECT 'technicians', technician_id FROM technicians
)
SELECT r.*,
       count(c.child_table) AS child_rows,
       count(c.child_table) - count(p.id) AS orphan_rows,
       count(c.child_table) - count(c.id) AS null_keys,
       count(DISTINCT c.id) - count(DISTINCT p.id) AS missing_parents
FROM relationships r
LEFT JOIN children c ON c.child_table = r.child_table AND c.parent_table = r.parent_table
LEFT JOIN parents p ON p.parent_table = c.parent_table AND p.id = c.id
GROUP BY ALL
