-- uses: decided_matches
WITH results AS (
    SELECT
        competition_id, season, unnest(teams_data) AS us, unnest(list_reverse(teams_data)) AS them
    FROM decided_matches
), totals AS (
    SELECT
        competition_id, season, us.team_id, t.name AS team_name, count(*) AS played,
        count(*) FILTER (us.score > them.score) AS won,
        count(*) FILTER (us.score = them.score) AS drawn,
        count(*) FILTER (us.score < them.score) AS lost,
        sum(us.score)::BIGINT AS goals_for, sum(them.score)::BIGINT AS goals_against,
        3 * won + drawn AS points
    FROM results
    LEFT JOIN teams t ON t.team_id = us.team_id
    GROUP BY competition_id, season, us.team_id, t.name
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY competition_id, season
        ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team_id)::INT AS place
FROM totals
