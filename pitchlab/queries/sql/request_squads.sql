-- uses: read_requests, named_players
WITH sides AS (
    SELECT request_id, unnest([1, 2]) AS side, unnest([(doc -> 'team1'), (doc -> 'team2')]) AS team
    FROM request_documents JOIN read_requests USING (request_id)
    WHERE kind = 'win'
), slots AS (
    SELECT
        request_id, side,
        unnest(json_keys(team)) AS slot, unnest(json_extract_string(team, '$.*')) AS name
    FROM sides
)
SELECT request_id, side, slot, name, player_id, role, birth_date
FROM slots
LEFT JOIN named_players USING (name)
WHERE slot <> 'name'
