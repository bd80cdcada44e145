-- uses: feed_records AS source_records, match_store
SELECT * FROM match_store
