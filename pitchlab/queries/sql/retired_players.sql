-- uses: predict_ratings
SELECT
    player_id, name, count(DISTINCT request_id) AS requests_named,
    count(DISTINCT request_id) FILTER (predicted_rating < 0.2) AS requests_retired,
    min(age) FILTER (predicted_rating < 0.2) AS youngest_age,
    min(predicted_rating) AS lowest_rating
FROM predict_ratings
JOIN players USING (player_id)
GROUP BY player_id, name
HAVING requests_retired > 0
