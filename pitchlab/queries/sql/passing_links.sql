WITH followed AS (
    SELECT
        match_id, player_id AS passer_id, event_type, [tag.id FOR tag IN tags] AS tag_ids,
        lead(player_id) OVER play AS receiver_id,
        lead(team_id) OVER play = team_id AS same_team,
        lead(match_period) OVER play = match_period AS same_period
    FROM (SELECT DISTINCT * FROM match_events WHERE match_id IS NOT NULL)
    WINDOW play AS (PARTITION BY match_id ORDER BY event_no)
)
SELECT
    passer_id, receiver_id, count(DISTINCT match_id) AS matches, count(*) AS passes,
    count(*) FILTER (list_contains(tag_ids, 302)) AS key_passes
FROM followed
WHERE event_type = 8 AND list_contains(tag_ids, 1801) AND same_team AND same_period
    AND passer_id <> receiver_id AND passer_id <> 0 AND receiver_id <> 0
GROUP BY passer_id, receiver_id
