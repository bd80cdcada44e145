-- The exported feeds, without the text of their lines.
-- uses: first_records
WITH ordered AS (
    SELECT
        feed_id, match_id, event_no, row_number() OVER feed AS turn,
        match_id IS DISTINCT FROM lag(match_id) OVER feed AS starts_run
    FROM match_events
    WINDOW feed AS (PARTITION BY feed_id ORDER BY event_no)
), exported AS (
    SELECT feed_id, 2 * turn AS turn, 'event' AS kind, match_id, event_no AS source_no FROM ordered
    UNION ALL
    SELECT feed_id, 2 * turn - 1, 'match', match_id, record_no
    FROM ordered JOIN first_records USING (match_id)
    WHERE starts_run
)
SELECT
    feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY turn) AS position,
    kind, match_id, source_no
FROM exported
