WITH medians AS (
    SELECT inspection_id, technician_id, inspection_date,
           quantile_disc(inspection_date, 0.5) OVER recent AS median,
           list_sort(list(inspection_date) OVER recent, 'DESC', 'NULLS LAST')[11] AS confirmed
    FROM inspections
    WINDOW recent AS (ORDER BY inspection_id ROWS 20 PRECEDING)
), delays AS (
    SELECT technician_id,
           greatest(greatest(median, max(confirmed) OVER so_far) - inspection_date, 0) AS delay
    FROM medians
    WINDOW so_far AS (ORDER BY inspection_id ROWS UNBOUNDED PRECEDING)
)
SELECT technician_id, count(*) AS inspection_count, count(*) FILTER (delay > 7) AS late_entries,
       max(delay) AS longest_delay_days
FROM delays
GROUP BY ALL
