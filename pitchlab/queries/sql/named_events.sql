SELECT
    e.event_no, e.match_id, e.team_id, e.player_id, e.event_type,
    p.name AS player_name, p.role, t.name AS team_name
FROM match_events e
LEFT JOIN players p USING (player_id)
LEFT JOIN teams t USING (team_id)
