-- uses: parse_events AS source_events, player_match_counters
SELECT * FROM player_match_counters
