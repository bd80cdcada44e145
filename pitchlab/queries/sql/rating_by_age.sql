-- uses: rating_history, birthdays
SELECT
    player_id, match_id, role,
    (year(match_date) - year(born)
        - (strftime(match_date, '%m%d') < strftime(born, '%m%d'))::INT)::INT AS age,
    rating
FROM rating_history
JOIN first_records USING (match_id)
JOIN birthdays USING (player_id)
WHERE match_date IS NOT NULL AND born IS NOT NULL
