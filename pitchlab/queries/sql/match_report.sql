-- uses: read_requests, match_incidents
WITH lists AS (
    SELECT
        match_id,
        coalesce(list(scorer ORDER BY position) FILTER (kind = 'goals'), []) AS goals,
        coalesce(list(scorer ORDER BY position) FILTER (kind = 'own_goals'), []) AS own_goals,
        coalesce(list(name ORDER BY position) FILTER (kind = 'yellow_cards'), []) AS yellow_cards,
        coalesce(list(name ORDER BY position) FILTER (kind = 'red_cards'), []) AS red_cards
    FROM first_records
    LEFT JOIN (SELECT *, struct_pack(name, team, number_of_goals) AS scorer FROM match_incidents)
        USING (match_id)
    GROUP BY match_id
)
SELECT
    request_id, if(match_id IS NULL, 'not_found', 'ok') AS status, match_id, date_text AS date,
    duration, t.name AS winner, venue, gameweek, goals, own_goals, yellow_cards, red_cards
FROM read_requests r
LEFT JOIN first_records m ON m.date_text = r.date AND m.label = r.label
LEFT JOIN teams t
    ON t.team_id = if(m.winner SIMILAR TO '[0-9]+', try_cast(m.winner AS BIGINT), NULL)
LEFT JOIN lists USING (match_id)
WHERE r.kind = 'match'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY record_no) = 1
