-- uses: rating_history_corrected AS corrected, last_ratings
WITH both_ratings AS (
    SELECT player_id, r.rating, coalesce(arg_max(c.rating, c.seq), 0.5e0) AS corrected_rating
    FROM last_ratings r
    LEFT JOIN corrected c USING (player_id)
    GROUP BY player_id, r.rating
), placed AS (
    SELECT
        *,
        rank() OVER (ORDER BY round(rating, 9) DESC) AS place,
        rank() OVER (ORDER BY round(corrected_rating, 9) DESC) AS corrected_place
    FROM both_ratings
)
SELECT *, place - corrected_place AS places_gained FROM placed
