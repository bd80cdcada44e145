-- uses: time_on_pitch, player_match_counters
SELECT
    competition_id, season, player_id, count(*) AS listed, count(*) FILTER (starter) AS starts,
    count(*) FILTER (t.minutes > 0) AS appearances,
    sum(greatest(t.minutes, 0))::BIGINT AS minutes,
    coalesce(sum(c.passes), 0)::BIGINT AS passes, coalesce(sum(c.shots), 0)::BIGINT AS shots,
    coalesce(sum(c.goals), 0)::BIGINT AS goals, coalesce(sum(c.fouls), 0)::BIGINT AS fouls,
    coalesce(sum(accurate_passes + accurate_key_passes) / nullif(sum(c.passes + key_passes), 0), 0)
        AS pass_accuracy,
    90 * coalesce(sum(c.goals), 0) / nullif(sum(greatest(t.minutes, 0)), 0) AS goals_per_90
FROM time_on_pitch t
JOIN first_records USING (match_id)
LEFT JOIN player_match_counters c USING (match_id, player_id)
GROUP BY competition_id, season, player_id
