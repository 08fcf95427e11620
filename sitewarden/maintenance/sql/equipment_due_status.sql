WITH items AS (
    SELECT *, coalesce(last_inspection_date, install_date) + 365 AS due,
           if(due < DATE '2026-06-30', 'Overdue', 'Compliant') AS implied
    FROM equipment
)
SELECT equipment_id, due AS next_due_date, implied AS status,
       greatest(DATE '2026-06-30' - due, 0) AS days_overdue,
       due <> items.next_due_date OR implied <> items.status AS changed
FROM items
