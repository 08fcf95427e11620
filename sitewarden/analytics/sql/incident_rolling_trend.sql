WITH counts AS (
    SELECT industry, severity, date_trunc('month', incident_date)::DATE AS first_day, count(*) AS n
    FROM incidents JOIN sites USING (site_id) JOIN customers USING (customer_id)
    GROUP BY ALL
), calendar AS (
    SELECT *, unnest((SELECT generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)
                      FROM counts))::DATE AS first_day
    FROM (SELECT DISTINCT industry, severity FROM counts)
)
SELECT strftime(first_day, '%Y-%m') AS incident_month, industry, severity,
       coalesce(n, 0) AS incident_count,
       (sum(incident_count) OVER (in_order ROWS 11 PRECEDING))::BIGINT AS trailing_12_months,
       incident_count - lag(incident_count, 12) OVER in_order AS year_change
FROM calendar LEFT JOIN counts USING (industry, severity, first_day)
WINDOW in_order AS (PARTITION BY industry, severity ORDER BY first_day)
