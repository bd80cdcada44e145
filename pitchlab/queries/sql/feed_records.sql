-- uses: route_feed
WITH documents AS (
    SELECT
        line_id, CASE WHEN kind = 'match' THEN line::JSON END AS doc
    FROM feed_lines JOIN route_feed USING (line_id)
    WHERE kind = 'match'
), team_lists AS (
    SELECT
        *,
        [
            {
                'team': team,
                'lists': [
                    [
                        {
                            'player_id': (p ->> 'playerId')::BIGINT,
                            'goals': p ->> 'goals', 'own_goals': p ->> 'ownGoals',
                            'yellow_cards': p ->> 'yellowCards', 'red_cards': p ->> 'redCards'
                        }
                        FOR p IN entries
                    ]
                    FOR entries IN [
                        json_extract(team, '$.formation.lineup[*]'),
                        json_extract(team, '$.formation.bench[*]')
                    ]
                ]
            }
            FOR team IN json_extract(doc, '$.teamsData.*')
        ] AS parts
    FROM documents
)
SELECT
    line_id AS record_no, (doc ->> 'wyId')::BIGINT AS match_id,
    (doc ->> 'competitionId')::BIGINT AS competition_id, (doc ->> 'season')::INT AS season,
    (doc ->> 'gameweek')::INT AS gameweek, doc ->> 'status' AS status,
    doc ->> 'dateutc' AS date_utc, doc ->> 'label' AS label, doc ->> 'duration' AS duration,
    doc ->> 'winner' AS winner, doc ->> 'venue' AS venue,
    [
        {
            'team_id': (part.team ->> 'teamId')::BIGINT,
            'side': part.team ->> 'side',
            'score': (part.team ->> 'score')::INT,
            'formation': {
                'lineup': part.lists[1],
                'bench': part.lists[2],
                'substitutions': [
                    {
                        'player_in': (s ->> 'playerIn')::BIGINT,
                        'player_out': (s ->> 'playerOut')::BIGINT,
                        'minute': (s ->> 'minute')::INT
                    }
                    FOR s IN json_extract(part.team, '$.formation.substitutions[*]')
                ]
            }
        }
        FOR part IN parts
    ] AS teams_data
FROM team_lists
WHERE match_id IS NOT NULL
