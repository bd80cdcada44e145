-- uses: flagged_events
SELECT * EXCLUDE (team_id) FROM flagged_events
