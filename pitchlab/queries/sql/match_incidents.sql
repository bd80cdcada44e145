-- uses: squad_rows
WITH incidents AS (
    SELECT *, 'goals' AS kind, goals AS number_of_goals FROM squad_rows WHERE goals > 0
    UNION ALL SELECT *, 'own_goals', own_goals FROM squad_rows WHERE own_goals > 0
    UNION ALL SELECT *, 'yellow_cards', NULL FROM squad_rows WHERE yellow_card
    UNION ALL SELECT *, 'red_cards', NULL FROM squad_rows WHERE red_card
)
SELECT match_id, kind, position, player_id, p.name, t.name AS team, number_of_goals
FROM incidents
LEFT JOIN players p USING (player_id)
LEFT JOIN teams t USING (team_id)
