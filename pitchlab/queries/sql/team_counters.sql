-- uses: flagged_events
SELECT
    match_id, team_id, count(*) AS event_count,
    count_if(COLUMNS(* EXCLUDE (event_no, match_id, team_id, player_id)))::BIGINT
FROM flagged_events
WHERE match_id IS NOT NULL AND team_id IS NOT NULL
GROUP BY match_id, team_id
