WITH merged AS (
    SELECT * FROM equipment ANTI JOIN equipment_updates USING (equipment_id)
    UNION ALL
    SELECT * EXCLUDE (update_id, changed_at, change_type)
    FROM equipment_updates
    QUALIFY change_type <> 'delete' AND row_number() OVER (
        PARTITION BY equipment_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT * FROM merged
