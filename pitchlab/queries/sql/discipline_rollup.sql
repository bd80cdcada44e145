-- uses: time_on_pitch, squad_rows, player_match_counters
WITH cards AS (
    SELECT match_id, player_id, bool_or(yellow_card) AS yellow, bool_or(red_card) AS red
    FROM squad_rows GROUP BY ALL
)
SELECT
    CASE grouping(competition_id, season, team_id)
        WHEN 0 THEN 'team' WHEN 1 THEN 'season' WHEN 3 THEN 'competition' ELSE 'all' END AS level,
    competition_id, season, team_id, count(DISTINCT match_id) AS matches,
    count(*) FILTER (yellow) AS yellow_cards, count(*) FILTER (red) AS red_cards,
    coalesce(sum(fouls), 0)::BIGINT AS fouls
FROM time_on_pitch
JOIN first_records USING (match_id)
JOIN cards USING (match_id, player_id)
LEFT JOIN player_match_counters USING (match_id, player_id)
GROUP BY ROLLUP (competition_id, season, team_id)
HAVING count(*) > 0
