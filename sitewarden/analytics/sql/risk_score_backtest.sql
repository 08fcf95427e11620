WITH items AS (
    SELECT site_id,
           coalesce(max(inspection_date) FILTER (inspection_date <= DATE '2025-12-31'),
                    install_date) + 365 < DATE '2025-12-31' AS is_overdue
    FROM equipment LEFT JOIN inspections USING (equipment_id)
    WHERE install_date <= DATE '2025-12-31'
    GROUP BY equipment_id, site_id, install_date
), totals AS (
    SELECT customer_id, count(is_overdue) AS items, count(*) FILTER (is_overdue) AS overdue,
           count(*) FILTER (incident_date <= DATE '2025-12-31') AS earlier,
           count(*) FILTER (incident_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30') AS later,
           count(DISTINCT site_id) AS site_count
    FROM customers JOIN sites USING (customer_id)
    LEFT JOIN (FROM items UNION ALL BY NAME FROM incidents) USING (site_id)
    WHERE trim(customer_name, ' ') <> ''
    GROUP BY customer_id HAVING count(is_overdue) > 0
), scored AS (
    SELECT *, ((1200 * overdue + items) // (2 * items) * 0.1 + 2 * earlier)::DECIMAL(12, 1) AS score
    FROM totals
), ranked AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY score DESC, customer_id) - 1) // count(*) OVER ()
                  AS tenth
    FROM scored
)
SELECT (tenth + 1)::INTEGER AS decile, count(*) AS customer_count, min(score) AS min_score,
       max(score) AS max_score, sum(site_count)::BIGINT AS site_count,
       sum(later)::BIGINT AS later_incidents, 100 * sum(later) / sum(site_count) AS incident_rate
FROM ranked
GROUP BY tenth
