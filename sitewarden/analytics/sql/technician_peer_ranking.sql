WITH yearly AS (
    SELECT technician_id, region, certification_level,
           year(inspection_date)::INTEGER AS inspection_year,
           count(*) AS n, count(*) FILTER (result = 'Fail') AS failed
    FROM inspections JOIN technicians USING (technician_id)
    GROUP BY ALL
)
SELECT technician_id, inspection_year, n AS inspections_completed,
       (rank() OVER (peers ORDER BY n DESC))::INTEGER AS volume_rank, failed / n AS fail_rate,
       (sum(failed) OVER peers - failed) / nullif(sum(n) OVER peers - n, 0) AS peer_fail_rate
FROM yearly
WINDOW peers AS (PARTITION BY region, certification_level, inspection_year)
