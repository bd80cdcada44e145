-- uses: player_match_counters
SELECT
    *,
    if(passes = 0, 0, (accurate_passes + accurate_key_passes) / (passes + key_passes))
        AS pass_accuracy,
    if(duels = 0, 0, (2 * won_duels + neutral_duels) / (2 * duels)) AS duel_effectiveness,
    if(free_kicks = 0, 0, (effective_free_kicks + penalties_scored) / free_kicks)
        AS free_kick_effectiveness,
    if(shots = 0, 0, (shots_scored + shots_on_target) / (2 * shots)) AS shot_effectiveness
FROM player_match_counters
