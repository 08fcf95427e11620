WITH per_session AS (
    SELECT session_id, t.customer_id, training_type,
           count(*) FILTER (session_date - incident_date BETWEEN 1 AND 90) AS earlier,
           count(*) FILTER (incident_date - session_date BETWEEN 1 AND 90) AS later
    FROM training_sessions t
    LEFT JOIN (FROM incidents JOIN sites USING (site_id)) USING (customer_id)
    WHERE session_date BETWEEN DATE '2024-03-31' AND DATE '2026-04-01'
    GROUP BY ALL
)
SELECT industry, training_type, count(*) AS session_count,
       sum(earlier)::BIGINT AS incidents_before, sum(later)::BIGINT AS incidents_after,
       incidents_after / nullif(incidents_before, 0) AS after_ratio
FROM per_session JOIN customers USING (customer_id)
GROUP BY industry, training_type
