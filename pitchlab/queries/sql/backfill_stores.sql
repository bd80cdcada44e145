-- uses: rating_history, partner_means
SELECT
    player_id, match_id, label, p.team_id, minutes,
    coalesce(pass_accuracy, 0) AS pass_accuracy,
    coalesce(duel_effectiveness, 0) AS duel_effectiveness,
    coalesce(free_kick_effectiveness, 0) AS free_kick_effectiveness,
    coalesce(shot_effectiveness, 0) AS shot_effectiveness,
    p.contribution, performance, rating, mean_chemistry
FROM rating_history
JOIN match_performance p USING (player_id, match_id)
JOIN first_records USING (match_id)
LEFT JOIN player_match_metrics USING (player_id, match_id)
LEFT JOIN partner_means USING (player_id)
