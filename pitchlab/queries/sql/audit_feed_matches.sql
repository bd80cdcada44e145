-- uses: parse_events, route_feed
WITH delivered AS (
    SELECT line_id, sent_at, match_id, true AS is_event FROM parse_events
    UNION ALL
    SELECT line_id, sent_at, (if(json_valid(line), line, NULL) ->> 'wyId')::BIGINT, false
    FROM feed_lines
    SEMI JOIN (SELECT line_id FROM route_feed WHERE kind = 'match') USING (line_id)
)
SELECT
    match_id, count(*) FILTER (NOT is_event) AS match_lines,
    count(*) FILTER (is_event) AS event_lines,
    first(is_event ORDER BY line_id) AS events_came_first,
    min(sent_at) AS first_sent, max(sent_at) AS last_sent,
    CASE
        WHEN match_id IN (SELECT match_id FROM match_records)
            THEN if(event_lines = 0, 'ignored', 'revises_history')
        WHEN match_lines > 0 AND event_lines > 0 THEN 'new_match'
        WHEN match_lines > 0 THEN 'no_events'
        ELSE 'stranded_events' END AS effect
FROM delivered
WHERE match_id IS NOT NULL
GROUP BY match_id
