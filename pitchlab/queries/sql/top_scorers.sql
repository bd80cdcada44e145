-- uses: squad_rows
WITH per_match AS (
    SELECT match_id, player_id, max(goals) AS scored FROM squad_rows GROUP BY ALL HAVING scored > 0
)
SELECT
    competition_id, season, player_id, name, sum(scored)::BIGINT AS goals,
    count(*) AS scoring_matches,
    rank() OVER (PARTITION BY competition_id, season ORDER BY sum(scored) DESC)::INT AS place
FROM per_match
JOIN first_records USING (match_id)
LEFT JOIN players USING (player_id)
GROUP BY competition_id, season, player_id, name
QUALIFY place <= 10
