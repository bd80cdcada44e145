-- uses: match_performance
WITH ordered AS (
    SELECT
        competition_id, season, gameweek, player_id, role, match_id, team_id, contribution,
        row_number() OVER (ORDER BY round(contribution, 9) DESC, player_id, match_id) AS turn
    FROM match_performance JOIN first_records USING (match_id) JOIN players USING (player_id)
    WHERE played AND gameweek IS NOT NULL AND role IN ('GK', 'DF', 'MD', 'FW')
), candidates AS (
    SELECT * FROM ordered
    QUALIFY turn = min(turn) OVER (PARTITION BY competition_id, season, gameweek, player_id)
), marked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY competition_id, season, gameweek, role ORDER BY turn)
            <= CASE role WHEN 'DF' THEN 3 WHEN 'MD' THEN 2 ELSE 1 END AS required
    FROM candidates
), chosen AS (
    SELECT * FROM marked
    QUALIFY required OR 4 >= row_number() OVER (
        PARTITION BY competition_id, season, gameweek, required ORDER BY turn)
)
SELECT * EXCLUDE (turn, required) FROM chosen
QUALIFY count(*) OVER (PARTITION BY competition_id, season, gameweek) = 11
