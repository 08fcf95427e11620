SELECT *, if(status = 'Overdue', DATE '2026-06-30' - next_due_date, 0) AS days_overdue
FROM equipment
