WITH due AS (
    SELECT region, strftime(next_due_date, '%Y-%m') AS due_month, count(*) AS items_due,
           count(DISTINCT site_id) AS sites_due
    FROM equipment JOIN sites USING (site_id) JOIN customers USING (customer_id)
    WHERE next_due_date BETWEEN DATE '2026-06-30' AND DATE '2027-06-30'
    GROUP BY ALL
), staff AS (
    SELECT region, count(*) AS heads FROM technicians GROUP BY ALL
)
SELECT due.*, coalesce(heads, 0) AS technician_count, items_due / heads AS items_per_technician
FROM due LEFT JOIN staff USING (region)
