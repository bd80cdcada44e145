-- uses: listings, substitutions
WITH deliveries AS (
    SELECT match_id, sum(copies)::BIGINT AS records, count(*) AS versions
    FROM (SELECT * EXCLUDE (record_no), count(*) AS copies FROM match_records GROUP BY ALL)
    GROUP BY match_id
), odd AS (
    SELECT match_id FROM match_teams LEFT JOIN listings USING (match_id, team_no)
    GROUP BY match_id, team_no
    HAVING count(DISTINCT player_id) FILTER (starter) <> 11
), repeated AS (
    SELECT match_id FROM listings GROUP BY match_id, player_id HAVING count(*) > 1
), stray AS (
    SELECT match_id FROM substitutions LEFT JOIN listings USING (match_id, team_no)
    GROUP BY match_id, team_no, substitution_no
    HAVING count(minute) = 0
        OR count(*) FILTER (player_id = player_in AND NOT starter) = 0
        OR count(*) FILTER (player_id = player_out) = 0
), counted AS (
    SELECT
        d.*, coalesce(len(teams_data), 0)::INT AS team_count,
        (SELECT count(*) FROM odd WHERE match_id = d.match_id)::INT AS odd_lineups,
        (SELECT count(*) FROM repeated WHERE match_id = d.match_id)::INT AS repeated_players,
        (SELECT count(*) FROM stray WHERE match_id = d.match_id)::INT AS stray_substitutions
    FROM deliveries d
    JOIN first_records USING (match_id)
)
SELECT
    *,
    versions = 1 AND team_count = 2 AND odd_lineups = 0 AND repeated_players = 0
        AND stray_substitutions = 0 AS sound
FROM counted
