-- uses: parse_events AS source_events, feed_records AS source_records, pair_chemistry
WITH rated AS (
    SELECT match_id, count(*) AS players, sum(passes) AS passes, avg(rating) AS mean_rating
    FROM rating_history LEFT JOIN player_match_counters USING (match_id, player_id)
    GROUP BY ALL
), paired AS (
    SELECT match_id, avg(chemistry) AS mean_chemistry
    FROM chemistry_deltas JOIN pair_chemistry USING (player_a, player_b)
    WHERE player_a <> player_b
    GROUP BY ALL
)
SELECT
    match_id, 1::BIGINT AS copies, label, coalesce(players, 0) AS rated_players,
    coalesce(passes, 0)::BIGINT AS passes, mean_rating, mean_chemistry
FROM first_records
LEFT JOIN rated USING (match_id)
LEFT JOIN paired USING (match_id)
