-- uses: rating_history
SELECT
    a.match_id, a.player_id AS player_a, b.player_id AS player_b,
    a.team_id IS NOT DISTINCT FROM b.team_id AS same_team,
    (a.change > 0 AND b.change > 0) OR (a.change < 0 AND b.change < 0) AS agree,
    if(same_team = agree, 1, -1) * abs((a.change + b.change) / 2) + 0e0 AS delta
FROM rating_history a
JOIN rating_history b ON a.match_id = b.match_id AND a.player_id <= b.player_id
