SELECT province, equipment_type, nullif(count(*) FILTER (status = 'Overdue'), 0) AS overdue_count
FROM equipment JOIN sites USING (site_id) JOIN customers USING (customer_id)
WHERE contract_type IN ('Annual', 'Multi-Year')
GROUP BY ALL
