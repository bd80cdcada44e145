-- uses: feed_records
SELECT * FROM match_records
UNION ALL
SELECT * FROM feed_records WHERE match_id NOT IN (SELECT match_id FROM match_records)
