-- uses: parse_events AS source_events, feed_records AS source_records, rating_history
SELECT * EXCLUDE (kickoff) FROM rating_history
