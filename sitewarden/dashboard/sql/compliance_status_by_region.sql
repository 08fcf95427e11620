SELECT region,
       nullif(count(*) FILTER (status = 'Compliant'), 0) AS compliant_count,
       nullif(count(*) FILTER (status = 'Overdue'), 0) AS overdue_count
FROM equipment LEFT JOIN sites USING (site_id) LEFT JOIN customers USING (customer_id)
GROUP BY ALL
