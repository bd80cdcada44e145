-- uses: parse_events AS source_events, feed_records AS source_records, last_ratings, partner_means
SELECT
    player_id, seq AS matches_rated, matches_played, match_id AS last_match_id, r.team_id,
    contribution, rating, coalesce(partners, 0) AS partners, mean_chemistry
FROM last_ratings r
JOIN match_performance USING (player_id, match_id)
LEFT JOIN partner_means USING (player_id)
