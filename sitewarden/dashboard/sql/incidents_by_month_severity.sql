SELECT strftime(incident_date, '%Y-%m') AS incident_month, severity, count(*) AS incident_count
FROM incidents
GROUP BY ALL
