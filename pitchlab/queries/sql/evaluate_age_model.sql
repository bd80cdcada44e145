-- uses: fit_age_model
WITH errors AS (
    SELECT *, rating - (intercept + slope * age) AS miss FROM split_ratings, fit_age_model
)
SELECT
    split, count(rating) AS row_count, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
    if(min(rating) < max(rating), 1 - avg(miss * miss) / var_pop(rating), NULL) AS r2
FROM (VALUES ('train', true), ('test', false)) AS splits(split, training)
LEFT JOIN errors USING (training)
GROUP BY split
