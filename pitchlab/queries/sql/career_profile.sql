-- uses: read_requests, named_players, stream_career_form
WITH careers AS (
    SELECT
        player_id, name, coalesce(matches, 0) AS matches, coalesce(fouls, 0) AS fouls,
        coalesce(goals, 0) AS goals, coalesce(own_goals, 0) AS own_goals,
        coalesce(100 * pass_accuracy, 0) AS percent_pass_accuracy,
        coalesce(100 * shot_effectiveness, 0) AS percent_shots_on_target
    FROM named_players
    LEFT JOIN stream_career_form USING (player_id)
)
SELECT request_id, if(player_id IS NULL, 'unknown_player', 'ok') AS status, c.*
FROM read_requests r
LEFT JOIN careers c ON c.name = r.name
WHERE kind = 'profile'
