WITH c AS (
    SELECT *, regexp_full_match(coalesce(customer_name, ''), ' *') AS faulty, NOT faulty AS kept
    FROM customers
), s AS (
    SELECT site_id, c.kept FROM sites LEFT JOIN c USING (customer_id)
), e AS (
    SELECT equipment_id, next_due_date < install_date AS faulty, s.kept AND NOT faulty AS kept
    FROM equipment LEFT JOIN s USING (site_id)
), i AS (
    SELECT *, inspection_id > min(inspection_id) OVER (
                  PARTITION BY equipment_id, technician_id, inspection_date, result) AS faulty
    FROM inspections
), verdicts (table_name, faulty, kept) AS (
    SELECT 'technicians', false, true FROM technicians
    UNION ALL SELECT 'customers', faulty, kept FROM c
    UNION ALL SELECT 'sites', false, kept FROM s
    UNION ALL SELECT 'equipment', faulty, kept FROM e
    UNION ALL SELECT 'incidents', false, kept FROM incidents LEFT JOIN s USING (site_id)
    UNION ALL SELECT 'training_sessions', false, kept
              FROM training_sessions LEFT JOIN c USING (customer_id)
    UNION ALL SELECT 'inspections', i.faulty, NOT i.faulty AND e.kept AND hire_date IS NOT NULL
              FROM i LEFT JOIN e USING (equipment_id) LEFT JOIN technicians USING (technician_id)
), names (table_name) AS (
    VALUES ('technicians'), ('customers'), ('sites'), ('equipment'), ('inspections'),
           ('incidents'), ('training_sessions')
)
SELECT table_name, count(faulty) AS input_rows, count(*) FILTER (faulty) AS own_fault_rows,
       count(*) FILTER (NOT faulty AND kept IS NOT TRUE) AS lost_parent_rows,
       count(*) FILTER (kept) AS published_rows
FROM names LEFT JOIN verdicts USING (table_name)
GROUP BY ALL
