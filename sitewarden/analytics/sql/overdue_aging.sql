WITH items AS (
    SELECT *, DATE '2026-06-30' - next_due_date AS age
    FROM equipment JOIN sites USING (site_id) JOIN customers USING (customer_id)
    WHERE status = 'Overdue'
)
SELECT region, equipment_type, count(*) AS overdue_count,
       count(*) FILTER (age <= 30) AS days_to_30,
       count(*) FILTER (age BETWEEN 31 AND 90) AS days_31_to_90,
       count(*) FILTER (age BETWEEN 91 AND 365) AS days_91_to_365,
       count(*) FILTER (age > 365) AS days_over_365,
       max(age) AS max_days_overdue, count(DISTINCT site_id) AS site_count
FROM items
GROUP BY ALL
