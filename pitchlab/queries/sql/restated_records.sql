-- uses: duplicate_matches
SELECT * FROM match_records
WHERE match_id NOT IN (SELECT match_id FROM duplicate_matches WHERE is_duplicate)
QUALIFY record_no = max(record_no) OVER (PARTITION BY match_id)
