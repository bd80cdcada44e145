-- uses: player_state, stream_career_form
WITH people AS (
    SELECT
        player_id, role, matches_played,
        [f.pass_accuracy, duel_effectiveness, free_kick_effectiveness, f.shot_effectiveness] AS form
    FROM player_state JOIN players USING (player_id) JOIN stream_career_form f USING (player_id)
), distances AS (
    SELECT s.player_id, role, c.player_id AS similar_id, list_distance(s.form, c.form) AS distance
    FROM people s JOIN people c USING (role)
    WHERE s.matches_played BETWEEN 1 AND 4 AND c.matches_played >= 5
)
SELECT
    player_id,
    row_number() OVER (PARTITION BY player_id ORDER BY distance, similar_id)::INT AS place,
    role, similar_id, distance
FROM distances
QUALIFY place <= 5
