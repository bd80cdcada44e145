-- uses: career_counters AS player_match_counters, counter_ratios
WITH scores AS (
    SELECT
        player_id,
        unnest([
            'pass_accuracy', 'duel_effectiveness', 'free_kick_effectiveness', 'shot_effectiveness'
        ]) AS metric,
        role,
        unnest([passes, duels, free_kicks, shots]) AS attempts,
        unnest([pass_accuracy, duel_effectiveness, free_kick_effectiveness, shot_effectiveness])
            AS score
    FROM counter_ratios JOIN players USING (player_id)
    WHERE role IN ('GK', 'DF', 'MD', 'FW')
)
SELECT
    *,
    count(*) OVER (PARTITION BY role, metric) AS peers,
    percent_rank() OVER (PARTITION BY role, metric ORDER BY score) AS percentile
FROM scores
WHERE attempts > 0
