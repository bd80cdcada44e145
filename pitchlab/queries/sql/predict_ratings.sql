-- uses: valid_members, request_days, fit_age_model
SELECT
    request_id, side, player_id,
    (year(asked_for) - year(born)
        - (strftime(asked_for, '%m%d') < strftime(born, '%m%d'))::INT)::INT AS age,
    intercept + slope * age AS predicted_rating
FROM valid_members
JOIN request_days USING (request_id)
JOIN birthdays USING (player_id)
JOIN fit_age_model ON true
