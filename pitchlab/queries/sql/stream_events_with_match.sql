-- uses: parse_events, feed_records AS source_records, listings
SELECT
    line_id, match_id, player_id, event_type, label, kickoff, record_no > line_id AS waited,
    EXISTS (
        SELECT 1 FROM listings l WHERE l.match_id = e.match_id AND l.player_id = e.player_id
    ) AS in_squad
FROM parse_events e
JOIN first_records USING (match_id)
