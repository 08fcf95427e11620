WITH stock AS (
    SELECT customer_id, count(*) AS items, count(*) FILTER (status = 'Overdue') AS overdue
    FROM equipment JOIN sites USING (site_id) JOIN customers USING (customer_id)
    WHERE trim(customer_name, ' ') <> ''
    GROUP BY ALL
), numbered AS (
    SELECT customer_id, incident_id, incident_date,
           row_number() OVER (PARTITION BY customer_id ORDER BY incident_date, incident_id) AS nth,
           count(*) OVER (PARTITION BY customer_id) AS incident_count
    FROM incidents JOIN sites USING (site_id)
)
SELECT customer_id, incident_id, incident_date AS crossed_on,
       60 * overdue / items + 2 * incident_count AS risk_score
FROM numbered JOIN stock USING (customer_id)
WHERE 60 * overdue + 2 * nth * items >= 50 * items
  AND 60 * overdue + 2 * (nth - 1) * items < 50 * items
