SELECT nullif(count(*) FILTER (status = 'Compliant'), 0) / count(*) AS compliance_rate,
       nullif(count(*) FILTER (status = 'Overdue'), 0) AS overdue_count
FROM equipment
