WITH totals AS (
    SELECT customer_name, industry, count(*) AS n, sum(attendee_count)::BIGINT AS attendees,
           (1000 * sum(pass_rate))::BIGINT AS thousandths
    FROM training_sessions JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT customer_name, industry, n AS sessions_delivered, attendees AS total_attendees,
       (sign(thousandths) * ((2 * abs(thousandths) + n) // (2 * n)) * 0.1)::DECIMAL(5, 1)
           AS avg_pass_rate_pct
FROM totals
