-- uses: rating_history
WITH dated AS (
    SELECT r.*, minutes, contribution, coalesce(strftime(kickoff, '%Y-%m'), '0000-00') AS month
    FROM rating_history r
    JOIN match_performance USING (player_id, match_id)
)
SELECT
    player_id, max(month) AS batch, count(DISTINCT month) AS versions,
    last(match_id ORDER BY seq) AS match_id, last(team_id ORDER BY seq) AS team_id,
    last(minutes ORDER BY seq) AS minutes, last(contribution ORDER BY seq) AS contribution,
    last(rating ORDER BY seq) AS rating,
    list(match_id ORDER BY seq) AS match_ids, list(played ORDER BY seq) AS played
FROM dated
GROUP BY player_id
