-- uses: parse_events AS source_events, feed_records AS source_records, pair_chemistry
SELECT * FROM pair_chemistry
