WITH facts AS (
    SELECT site_id, 'item' AS kind, status FROM equipment
    UNION ALL SELECT site_id, 'incident', NULL FROM incidents
), scores AS (
    SELECT customer_id, customer_name, greatest(count(status), 1) AS items,
           (60 * count(*) FILTER (status = 'Overdue')
               + 2 * items * count(*) FILTER (kind = 'incident')) / items AS risk_score
    FROM facts JOIN sites USING (site_id) JOIN customers USING (customer_id)
    GROUP BY customer_id, customer_name
)
SELECT (row_number() OVER (ORDER BY risk_score DESC, customer_id))::INTEGER AS risk_rank,
       customer_id, customer_name, risk_score
FROM scores
WHERE risk_score > 0
QUALIFY risk_rank <= 10
