-- uses: valid_members, pair_chemistry
SELECT
    a.request_id, a.side, a.player_id AS player_a, b.player_id AS player_b,
    c.chemistry IS NOT NULL AS known, coalesce(c.chemistry, 0.5e0) AS chemistry
FROM valid_members a
JOIN valid_members b
    ON a.request_id = b.request_id AND a.side = b.side AND a.player_id <= b.player_id
LEFT JOIN pair_chemistry c ON c.player_a = a.player_id AND c.player_b = b.player_id
