WITH gaps AS (
    SELECT *, incident_date - lag(incident_date) OVER (PARTITION BY site_id ORDER BY incident_date)
                  AS gap
    FROM incidents
), runs AS (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY site_id ORDER BY incident_date) AS run
    FROM gaps
)
SELECT site_id, min(incident_date) AS first_date, max(incident_date) AS last_date,
       count(*) AS incident_count,
       arg_max(severity, list_position(['Low', 'Medium', 'High', 'Critical'], severity))
           AS worst_severity
FROM runs
GROUP BY site_id, run
HAVING incident_count >= 3
