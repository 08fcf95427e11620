WITH item_events AS (
    SELECT *, 'stored' AS change_type FROM equipment
    UNION ALL BY NAME SELECT DISTINCT * FROM equipment_updates
)
SELECT equipment_id,
       (count(*) FILTER (change_type <> 'delete') OVER in_order)::INTEGER AS version_no,
       site_id, next_due_date, status,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM item_events
WINDOW in_order AS (PARTITION BY equipment_id ORDER BY changed_at NULLS FIRST, update_id)
QUALIFY change_type <> 'delete'
