SELECT 'Illogical Due Dates' AS check_name,
       count(*) FILTER (next_due_date < install_date) AS issues_found
FROM equipment
