-- uses: valid_members, player_state
SELECT
    request_id, side, player_id, matches_played,
    own_goals::DOUBLE AS own_goals, contribution, goals::DOUBLE AS goals,
    100 * pass_accuracy AS pass_percent, 100e0 * fouls AS fouls_x100, rating,
    rating < 5 AS clustered
FROM valid_members
JOIN player_state USING (player_id)
WHERE matches_played < 5
