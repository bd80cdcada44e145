-- uses: corrected_performance AS match_performance, rating_history
SELECT player_id, match_id, seq, r.team_id, minutes, performance, rating, change
FROM rating_history r
JOIN match_performance USING (player_id, match_id)
