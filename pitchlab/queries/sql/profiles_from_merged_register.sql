-- uses: read_requests, read_players, merge_player_register, last_ratings, player_match_metrics
WITH extras AS (
    SELECT player_id, first(other_fields ORDER BY file_id DESC, line_no) AS other_fields
    FROM read_players
    WHERE problem IS NULL
    GROUP BY player_id
), answers AS (
    SELECT
        p.* EXCLUDE (action), coalesce(other_fields, []) AS other_fields,
        coalesce(m.own_goals, 0) AS fouls, coalesce(m.contribution, 0) AS goals,
        coalesce(m.goals, 0) AS own_goals,
        100 * coalesce(m.pass_accuracy, 0) AS percent_pass_accuracy,
        100e0 * coalesce(m.fouls, 0) AS percent_shots_on_target
    FROM merge_player_register p
    LEFT JOIN extras USING (player_id)
    LEFT JOIN last_ratings USING (player_id)
    LEFT JOIN player_match_metrics m USING (player_id, match_id)
    QUALIFY p.player_id = min(p.player_id) OVER (PARTITION BY p.name)
)
SELECT request_id, if(a.player_id IS NULL, 'unknown_player', 'ok') AS status, a.*
FROM read_requests r LEFT JOIN answers a ON a.name = r.name
WHERE kind = 'profile'
