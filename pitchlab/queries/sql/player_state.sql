-- uses: last_ratings, player_match_metrics
SELECT
    player_id,
    coalesce(seq, 0) AS matches_rated, coalesce(matches_played, 0) AS matches_played,
    match_id AS last_match_id, team_id, coalesce(rating, 0.5e0) AS rating,
    coalesce(pass_accuracy, 0) AS pass_accuracy,
    coalesce(shot_effectiveness, 0) AS shot_effectiveness,
    coalesce(contribution, 0) AS contribution,
    coalesce(fouls, 0) AS fouls, coalesce(own_goals, 0) AS own_goals, coalesce(goals, 0) AS goals
FROM players
LEFT JOIN last_ratings USING (player_id)
LEFT JOIN player_match_metrics USING (player_id, match_id)
