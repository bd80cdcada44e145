-- uses: request_squads, request_days, time_on_pitch, player_match_metrics, first_records
WITH probes AS (
    SELECT request_id, side, slot, player_id, asked_for
    FROM request_squads JOIN request_days USING (request_id)
    WHERE player_id IS NOT NULL AND asked_for IS NOT NULL
), known AS (
    SELECT
        player_id, asked_for, match_id, minutes, row_number() OVER career AS turn,
        coalesce(contribution * (1 - 0.005e0 * own_goals - 0.05e0 * goals), 0)
            * if(minutes = 90, 1.05e0, minutes / 2) AS performance
    FROM (SELECT DISTINCT player_id, asked_for FROM probes)
    JOIN time_on_pitch USING (player_id)
    JOIN first_records USING (match_id)
    LEFT JOIN player_match_metrics USING (match_id, player_id)
    WHERE match_date IS NULL OR match_date < asked_for
    WINDOW career AS (PARTITION BY player_id, asked_for ORDER BY kickoff NULLS FIRST, match_id)
    QUALIFY count(contribution) OVER career > 0
), states AS (
    SELECT
        player_id, asked_for, arg_max(match_id, turn) AS match_id,
        list_reduce([0.5e0] || list(performance ORDER BY turn), lambda old, p: (p + old) / 2)
            AS rating,
        count(*) FILTER (minutes > 0) AS matches_played
    FROM known
    GROUP BY player_id, asked_for
)
SELECT
    request_id, side, slot, player_id, match_id, coalesce(rating, 0.5e0) AS rating,
    coalesce(matches_played, 0) AS matches_played
FROM probes LEFT JOIN states USING (player_id, asked_for)
