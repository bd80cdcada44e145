-- uses: chemistry_deltas
SELECT
    player_a, player_b,
    count_if(same_team)::BIGINT AS matches_together,
    count_if(NOT same_team)::BIGINT AS matches_against,
    0.5e0 + sum(delta) AS chemistry
FROM chemistry_deltas
GROUP BY ALL
