-- uses: rating_by_age
SELECT
    competition_id, role, count(*) AS row_count, count(DISTINCT player_id) AS player_count,
    if(min(age) = max(age), 0, regr_slope(rating, age)) AS slope,
    if(min(age) = max(age), avg(rating), regr_intercept(rating, age)) AS intercept,
    min(age) AS youngest, max(age) AS oldest
FROM rating_by_age
JOIN first_records USING (match_id)
GROUP BY competition_id, role
