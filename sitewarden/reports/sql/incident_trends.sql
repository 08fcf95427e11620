SELECT strftime(incident_date, '%Y-%m') AS incident_month, industry, severity,
       count(*) AS incident_count
FROM incidents JOIN sites USING (site_id) JOIN customers USING (customer_id)
GROUP BY ALL
