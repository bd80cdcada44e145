-- uses: flagged_events
SELECT
    match_id, player_id,
    count_if(COLUMNS(* EXCLUDE (event_no, match_id, team_id, player_id)))::BIGINT
FROM flagged_events
WHERE match_id IS NOT NULL AND player_id IS NOT NULL
GROUP BY match_id, player_id
