WITH grid AS (
    SELECT industry, customer_count,
           unnest((SELECT list(DISTINCT training_type) FROM training_sessions)) AS training_type
    FROM (SELECT industry, count(*) AS customer_count FROM customers GROUP BY ALL)
), recent AS (
    SELECT * FROM training_sessions JOIN customers USING (customer_id)
    WHERE session_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
)
SELECT industry, training_type, customer_count, count(DISTINCT customer_id) AS trained_customers,
       trained_customers / customer_count AS coverage,
       coalesce(sum(attendee_count), 0)::BIGINT AS total_attendees,
       sum(attendee_count * pass_rate) / nullif(total_attendees, 0) AS weighted_pass_rate
FROM grid LEFT JOIN recent USING (industry, training_type)
GROUP BY industry, training_type, customer_count
