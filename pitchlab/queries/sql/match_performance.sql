-- uses: time_on_pitch, player_match_metrics, first_records
WITH since_first_event AS (
    SELECT
        match_id, player_id, team_id, minutes, minutes > 0 AS played,
        coalesce(m.contribution, 0) AS contribution, coalesce(m.fouls, 0) AS fouls,
        coalesce(m.own_goals, 0) AS own_goals, coalesce(m.goals, 0) AS goals
    FROM time_on_pitch
    JOIN first_records USING (match_id)
    LEFT JOIN player_match_metrics m USING (match_id, player_id)
    QUALIFY 0 < count(m.contribution) OVER (
        PARTITION BY player_id ORDER BY kickoff NULLS FIRST, match_id)
)
SELECT
    *,
    contribution * if(minutes = 90, 1.05e0, minutes / 2)
        * (1 - 0.005e0 * own_goals - 0.05e0 * goals) AS performance
FROM since_first_event
