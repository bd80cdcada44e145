-- uses: rating_history
SELECT *, (count_if(played) OVER (PARTITION BY player_id))::BIGINT AS matches_played
FROM rating_history
QUALIFY seq = max(seq) OVER (PARTITION BY player_id)
