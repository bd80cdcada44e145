-- uses: career_form
SELECT * RENAME (match_id AS last_match_id, seq AS matches)
FROM (SELECT player_id, seq, * EXCLUDE (player_id, seq) FROM career_form)
QUALIFY seq = max(seq) OVER (PARTITION BY player_id)
