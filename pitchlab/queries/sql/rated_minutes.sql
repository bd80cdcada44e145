-- uses: rating_history, match_performance
SELECT player_id, match_id, minutes, rating
FROM rating_history JOIN match_performance USING (player_id, match_id)
