WITH inspected AS (
    SELECT
        *,
        CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object,
        CASE WHEN is_object THEN json_keys(line) ELSE [] END AS top_keys
    FROM feed_lines
)
SELECT
    line_id, feed_id,
    CASE
        WHEN list_contains(top_keys, 'status') THEN 'match'
        WHEN list_contains(top_keys, 'eventId') THEN 'event'
        ELSE 'reject' END AS kind,
    CASE
        WHEN kind <> 'reject' THEN NULL
        WHEN coalesce(trim(line, ' '), '') = '' THEN 'empty'
        WHEN is_object THEN 'unknown_record'
        ELSE 'not_object' END AS reason
FROM inspected
