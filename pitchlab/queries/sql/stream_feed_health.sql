-- uses: route_feed, parse_events
SELECT
    l.feed_id, date_trunc('hour', l.sent_at) AS hour_start, count(*) AS line_count,
    count(*) FILTER (kind = 'match') AS match_lines,
    count(*) FILTER (kind = 'event') AS event_lines,
    count(*) FILTER (kind = 'reject') AS rejects,
    count(*) FILTER (player_id = 0) AS unidentified
FROM feed_lines l
JOIN route_feed USING (line_id)
LEFT JOIN parse_events USING (line_id)
GROUP BY ALL
