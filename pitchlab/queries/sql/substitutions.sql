-- uses: match_teams
SELECT
    match_id, team_no,
    generate_subscripts(team.formation.substitutions, 1) AS substitution_no,
    unnest(team.formation.substitutions, recursive := true)
FROM match_teams
