WITH by_customer AS (
    SELECT customer_id, count(*) AS sessions, coalesce(sum(attendee_count), 0) AS attendees,
           coalesce(sum((pass_rate * 1000)::BIGINT), 0) AS thousandths
    FROM {training_sessions}
    GROUP BY customer_id
)
SELECT customer_name, industry, sum(sessions) AS sessions_delivered,
       sum(attendees) AS total_attendees,
       (sum(thousandths)::DECIMAL(19) / (10 * sum(sessions)))::DECIMAL(5, 1) AS avg_pass_rate_pct
FROM by_customer JOIN {customers} USING (customer_id)
GROUP BY customer_name, industry
