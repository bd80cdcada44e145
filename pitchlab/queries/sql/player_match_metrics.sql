-- uses: counter_ratios
SELECT
    match_id, player_id,
    pass_accuracy, duel_effectiveness, free_kick_effectiveness, shot_effectiveness,
    (pass_accuracy + duel_effectiveness + free_kick_effectiveness + shot_effectiveness) / 4
        AS contribution,
    fouls, own_goals, goals
FROM counter_ratios
