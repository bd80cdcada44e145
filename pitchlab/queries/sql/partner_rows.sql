-- uses: pair_chemistry
SELECT player_a AS player_id, player_b AS partner_id, matches_together, chemistry
FROM pair_chemistry WHERE player_a <> player_b
UNION ALL
SELECT player_b, player_a, matches_together, chemistry
FROM pair_chemistry WHERE player_a <> player_b
