-- uses: request_squads
SELECT
    request_id, side, count(slot) AS slots,
    count(slot) FILTER (player_id IS NULL) AS "unknown",
    count(DISTINCT player_id) AS distinct_players,
    count(*) FILTER (role = 'GK') AS goalkeepers, count(*) FILTER (role = 'DF') AS defenders,
    count(*) FILTER (role = 'MD') AS midfielders, count(*) FILTER (role = 'FW') AS forwards,
    CASE
        WHEN "unknown" > 0 THEN 'unknown_player'
        WHEN slots = 11 AND distinct_players = 11 AND goalkeepers >= 1 AND defenders >= 3
            AND midfielders >= 2 AND forwards >= 1 THEN 'ok'
        ELSE 'invalid_team' END AS status
FROM (SELECT request_id, unnest([1, 2]) AS side FROM read_requests WHERE kind = 'win')
LEFT JOIN request_squads USING (request_id, side)
GROUP BY request_id, side
