WITH overdue AS (
    -- Lanes spread the items of one very large site over many tasks.
    SELECT *, pmod(hash(equipment_id), 1024) AS lane FROM {equipment} WHERE status = 'Overdue'
), places AS (
    SELECT site_id, lane, site_name, customer_name, region
    FROM (SELECT DISTINCT site_id, lane FROM overdue)
    JOIN (SELECT * FROM {sites} JOIN {customers} USING (customer_id)) USING (site_id)
)
SELECT equipment_id, equipment_type, site_name, customer_name, region, last_inspection_date,
       next_due_date,
       datediff(coalesce(session.report_day, current_date()), next_due_date)::BIGINT AS days_overdue
FROM overdue JOIN places USING (site_id, lane)
