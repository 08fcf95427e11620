WITH items AS (
    SELECT equipment_type, bool_or(result = 'Fail') AS failed,
           coalesce(min(inspection_date) FILTER (result = 'Fail'), max(inspection_date))
               - min(inspection_date) AS duration_days
    FROM inspections JOIN equipment USING (equipment_id)
    GROUP BY equipment_id, equipment_type
), steps AS (
    SELECT equipment_type, duration_days, at_risk, count(*) AS failures
    FROM (
        SELECT *, count(*) OVER (PARTITION BY equipment_type ORDER BY duration_days DESC) AS at_risk
        FROM items
    )
    WHERE failed
    GROUP BY ALL
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY equipment_type ORDER BY duration_days)
              AS survival
FROM steps
