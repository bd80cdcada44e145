-- uses: rating_history
WITH seasons AS (
    SELECT
        competition_id, season, player_id, count(*) FILTER (played) AS matches_played,
        last(rating ORDER BY seq) AS rating, last(team_id ORDER BY seq) AS team_id
    FROM rating_history JOIN first_records USING (match_id)
    GROUP BY competition_id, season, player_id
)
SELECT
    competition_id, season, role,
    row_number() OVER (
        PARTITION BY competition_id, season, role
        ORDER BY round(rating, 9) DESC, player_id)::INT AS place,
    player_id, name, team_id, matches_played, rating
FROM seasons
JOIN players USING (player_id)
WHERE matches_played >= 5 AND role IN ('GK', 'DF', 'MD', 'FW')
QUALIFY place <= 10
