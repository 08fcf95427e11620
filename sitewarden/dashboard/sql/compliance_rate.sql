SELECT coalesce(nullif(concat_ws('+',
           CASE WHEN grouping(province) = 0 THEN 'province' END,
           CASE WHEN grouping(contract_type) = 0 THEN 'contract_type' END,
           CASE WHEN grouping(equipment_type) = 0 THEN 'equipment_type' END
       ), ''), 'total') AS grain,
       province, contract_type, equipment_type,
       nullif(count(*) FILTER (status = 'Compliant'), 0) / count(*) AS compliance_rate
FROM equipment LEFT JOIN sites USING (site_id) LEFT JOIN customers USING (customer_id)
GROUP BY CUBE (province, contract_type, equipment_type)
HAVING count(*) > 0
