WITH names (table_name) AS (
    VALUES ('technicians'), ('customers'), ('sites'), ('equipment'), ('inspections'),
           ('incidents'), ('training_sessions')
), records (table_name, fields, texts) AS (
    SELECT 'technicians', [UNPACK(COLUMNS(*)::VARCHAR)], [full_name, region, certification_level]
    FROM technicians
    UNION ALL
    SELECT 'customers', [UNPACK(COLUMNS(*)::VARCHAR)],
           [customer_name, industry, region, contract_type]
    FROM customers
    UNION ALL
    SELECT 'sites', [UNPACK(COLUMNS(*)::VARCHAR)], [site_name, province] FROM sites
    UNION ALL
    SELECT 'equipment', [UNPACK(COLUMNS(*)::VARCHAR)], [equipment_type, status] FROM equipment
    UNION ALL
    SELECT 'inspections', [UNPACK(COLUMNS(*)::VARCHAR)], [result, notes] FROM inspections
    UNION ALL
    SELECT 'incidents', [UNPACK(COLUMNS(*)::VARCHAR)], [incident_type, severity, root_cause]
    FROM incidents
    UNION ALL
    SELECT 'training_sessions', [UNPACK(COLUMNS(*)::VARCHAR)], [training_type]
    FROM training_sessions
)
SELECT table_name, count(fields) AS row_count,
       coalesce(sum(len(fields) - list_count(fields)), 0)::BIGINT AS null_fields,
       coalesce(sum(len([t FOR t IN texts IF t = ''])), 0)::BIGINT AS empty_texts,
       coalesce(sum(list_sum([length(t) FOR t IN texts])), 0)::BIGINT AS text_chars
FROM names LEFT JOIN records USING (table_name)
GROUP BY ALL
