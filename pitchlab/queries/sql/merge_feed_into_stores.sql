-- uses: last_ratings AS ratings_before
-- uses: merged_events AS source_events, merged_records AS source_records
-- uses: last_ratings, partner_means
SELECT
    player_id, coalesce(b.seq, 0) AS matches_before, b.rating AS rating_before,
    a.seq AS matches_rated, a.rating, coalesce(partners, 0) AS partners, mean_chemistry
FROM last_ratings a
LEFT JOIN ratings_before b USING (player_id)
LEFT JOIN partner_means USING (player_id)
