-- uses: corrected_performance AS match_performance, read_requests, named_players, player_state
WITH careers AS (
    SELECT
        player_id,
        coalesce(sum(fouls), 0)::BIGINT AS career_fouls,
        coalesce(sum(goals), 0)::BIGINT AS career_goals,
        coalesce(sum(own_goals), 0)::BIGINT AS career_own_goals
    FROM players
    LEFT JOIN rating_history USING (player_id)
    LEFT JOIN player_match_metrics USING (player_id, match_id)
    GROUP BY player_id
)
SELECT
    request_id, if(player_id IS NULL, 'unknown_player', 'ok') AS status, player_id, p.name,
    matches_played, fouls, goals, own_goals, 100 * pass_accuracy AS percent_pass_accuracy,
    100 * shot_effectiveness AS percent_shots_on_target, rating,
    career_fouls, career_goals, career_own_goals
FROM read_requests r
LEFT JOIN named_players p ON p.name = r.name
LEFT JOIN player_state USING (player_id)
LEFT JOIN careers USING (player_id)
WHERE kind = 'profile'
