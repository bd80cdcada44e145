-- uses: parse_events
WITH deliveries AS (
    SELECT event_no, feed_id, sent_at, match_id, player_id, event_type, sub_type, tags
    FROM parse_events
)
SELECT DISTINCT * FROM deliveries WHERE event_no IS NOT NULL
UNION ALL
SELECT * FROM deliveries WHERE event_no IS NULL
