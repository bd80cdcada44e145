-- uses: match_teams
WITH lists AS (
    SELECT *, true AS starter, team.formation.lineup AS entries FROM match_teams
    UNION ALL
    SELECT *, false, team.formation.bench FROM match_teams
), flat AS (
    SELECT *, generate_subscripts(entries, 1) AS entry_no, unnest(entries) AS entry FROM lists
)
SELECT match_id, team_no, team.team_id, team.side, starter, entry_no, entry.*
FROM flat
WHERE entry.player_id IS NOT NULL
