-- Per month: distinct reviews, mean stars and distinct authors.
WITH reviews AS (
    SELECT DISTINCT ON (review_id) * FROM review
)
SELECT substring(date, 1, 7) AS month, CAST(count(*) AS BIGINT) AS reviews, avg(stars) AS mean_stars,
       CAST(count(DISTINCT user_id) AS BIGINT) AS authors
FROM reviews
GROUP BY 1
