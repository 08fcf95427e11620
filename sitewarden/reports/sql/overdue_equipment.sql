SELECT equipment_id, equipment_type, site_name, customer_name, region, last_inspection_date,
       next_due_date, DATE '2026-06-30' - next_due_date AS days_overdue
FROM equipment JOIN sites USING (site_id) JOIN customers USING (customer_id)
WHERE status = 'Overdue'
