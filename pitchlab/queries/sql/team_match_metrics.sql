-- uses: team_counters AS player_match_counters, counter_ratios
SELECT
    match_id, team_id, event_count, passes, fouls, goals,
    pass_accuracy, duel_effectiveness, free_kick_effectiveness, shot_effectiveness,
    passes / nullif(sum(passes) OVER (PARTITION BY match_id), 0) AS pass_share
FROM counter_ratios
