-- uses: player_match_metrics, first_records
WITH ordered AS (
    SELECT
        player_id, match_id, row_number() OVER career AS seq,
        list(COLUMNS('accuracy|effectiveness|contribution')) OVER career,
        (sum(COLUMNS('fouls|goals')) OVER career)::BIGINT
    FROM player_match_metrics
    LEFT JOIN first_records USING (match_id)
    WINDOW career AS (PARTITION BY player_id ORDER BY kickoff NULLS FIRST, match_id)
), folded AS (
    SELECT
        player_id, match_id, seq,
        list_reduce(
            [0e0] || COLUMNS('accuracy|effectiveness|contribution'),
            lambda form, score: (score + form) / 2),
        fouls, own_goals, goals
    FROM ordered
)
SELECT
    player_id, match_id, seq,
    if(passing < 1e-12, 0, passing) AS pass_accuracy,
    if(duels < 1e-12, 0, duels) AS duel_effectiveness,
    if(free_kicks < 1e-12, 0, free_kicks) AS free_kick_effectiveness,
    if(shots < 1e-12, 0, shots) AS shot_effectiveness,
    if(overall < 1e-12, 0, overall) AS contribution,
    fouls, own_goals, goals
FROM folded f(player_id, match_id, seq, passing, duels, free_kicks, shots, overall)
