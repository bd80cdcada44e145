-- uses: split_ratings
SELECT
    count(*) AS train_rows,
    (SELECT count(*) FROM split_ratings WHERE NOT training) AS test_rows,
    if(min(age) = max(age), 0, regr_slope(rating, age)) AS slope,
    if(min(age) = max(age), avg(rating), regr_intercept(rating, age)) AS intercept
FROM split_ratings
WHERE training
