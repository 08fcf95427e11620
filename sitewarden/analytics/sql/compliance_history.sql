WITH item_months AS (
    SELECT equipment_id, install_date, region,
           last_day(DATE '2025-01-01' + to_months(unnest(range(18))::INTEGER)) AS month_end
    FROM equipment JOIN sites USING (site_id) JOIN customers USING (customer_id)
)
SELECT month_end, region, count(*) AS total_equipment,
       count(*) FILTER (coalesce(inspection_date, install_date) + 365 < month_end) AS overdue_count,
       (total_equipment - overdue_count) / total_equipment AS compliance_rate
FROM item_months m
ASOF LEFT JOIN inspections i ON m.equipment_id = i.equipment_id AND month_end >= inspection_date
WHERE install_date <= month_end
GROUP BY month_end, region
