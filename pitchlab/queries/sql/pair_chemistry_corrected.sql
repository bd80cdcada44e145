-- uses: corrected_performance AS match_performance, pair_chemistry
SELECT * FROM pair_chemistry WHERE player_a < player_b
