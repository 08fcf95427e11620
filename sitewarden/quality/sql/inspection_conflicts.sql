SELECT inspection_id,
       coalesce(inspection_date < install_date, false) AS before_install,
       coalesce(inspection_date < hire_date, false) AS before_hire,
       result = 'Pass' AND deficiencies_found <> 0
           OR result IN ('Pass with Deficiency', 'Fail') AND deficiencies_found < 1
           AS count_mismatch,
       count(DISTINCT result) OVER (PARTITION BY equipment_id, inspection_date) > 1
           AS result_conflict
FROM inspections
LEFT JOIN equipment USING (equipment_id)
LEFT JOIN technicians USING (technician_id)
QUALIFY before_install OR before_hire OR count_mismatch OR result_conflict
