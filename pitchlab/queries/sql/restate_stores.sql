-- uses: rated_minutes AS rated_before
-- uses: restated_events AS source_events, restated_records AS source_records
-- uses: rated_minutes, partner_means
SELECT
    player_id, match_id,
    CASE WHEN b.rating IS NULL THEN 'inserted' WHEN a.rating IS NULL THEN 'deleted' ELSE 'kept' END
        AS action,
    b.minutes AS minutes_before, b.rating AS rating_before, a.minutes, a.rating,
    coalesce(partners, 0) AS partners, mean_chemistry
FROM rated_minutes a
FULL JOIN rated_before b USING (player_id, match_id)
LEFT JOIN partner_means USING (player_id)
