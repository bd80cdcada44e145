-- uses: player_match_counters
SELECT player_id, sum(COLUMNS(* EXCLUDE (match_id, player_id)))::BIGINT
FROM player_match_counters
GROUP BY player_id
