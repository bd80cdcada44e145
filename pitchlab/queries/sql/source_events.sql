-- The events that the ratings are made from.
SELECT
    match_id, team_id, player_id, event_type, sub_type, [tag.id FOR tag IN tags] AS tags, event_no
FROM match_events
