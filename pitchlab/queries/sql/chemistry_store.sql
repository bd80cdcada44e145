-- uses: chemistry_deltas
WITH dated AS (
    SELECT
        d.*, coalesce(strftime(kickoff, '%Y-%m'), '0000-00') AS period,
        max(period) OVER (PARTITION BY player_a, player_b) AS batch
    FROM chemistry_deltas d
    JOIN first_records USING (match_id)
)
SELECT
    player_a, player_b, batch, count(DISTINCT period) AS versions,
    0.5e0 + sum(delta) AS chemistry,
    0.5e0 + coalesce(sum(delta) FILTER (period < batch), 0) AS previous
FROM dated
GROUP BY player_a, player_b, batch
