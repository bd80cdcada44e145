-- uses: route_feed
WITH documents AS (
    SELECT l.*, CASE WHEN kind = 'event' THEN line::JSON END AS doc
    FROM feed_lines l JOIN route_feed USING (line_id)
    WHERE kind = 'event'
), integers AS (
    SELECT
        *,
        [
            if(regexp_full_match(v::VARCHAR, '-?\d+'), try_cast(v::VARCHAR AS BIGINT), NULL)
            FOR v IN json_extract(
                doc, ['id', 'matchId', 'teamId', 'playerId', 'eventId', 'subEventId'])
        ] AS n
    FROM documents
)
SELECT
    line_id, feed_id, sent_at,
    n[1] AS event_no, n[2] AS match_id, n[3] AS team_id, n[4] AS player_id,
    try_cast(n[5] AS INT) AS event_type, try_cast(n[6] AS INT) AS sub_type,
    [
        if(regexp_full_match(v, '-?\d+'), try_cast(v AS INT), NULL)
        FOR v IN [json_extract(tag, 'id')::VARCHAR FOR tag IN json_extract(doc, '$.tags[*]')]
    ] AS tags
FROM integers
