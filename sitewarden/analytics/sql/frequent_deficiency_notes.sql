WITH counts AS (
    SELECT trim(regexp_replace(lower(notes), '[ \t\r\n]+', ' ', 'g'), ' ') AS note,
           count(*) AS note_count
    FROM inspections
    WHERE note <> ''
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY note_count DESC, note))::INTEGER AS note_rank, *
FROM counts
QUALIFY note_rank <= 10
