-- uses: read_requests, named_players, player_state
SELECT
    request_id, if(p.player_id IS NULL, 'unknown_player', 'ok') AS status, p.*,
    s.own_goals AS fouls, s.contribution AS goals, s.goals AS own_goals,
    100 * s.pass_accuracy AS percent_pass_accuracy, 100e0 * s.fouls AS percent_shots_on_target
FROM read_requests r
LEFT JOIN named_players p ON p.name = r.name
LEFT JOIN player_state s ON s.player_id = p.player_id
WHERE kind = 'profile'
