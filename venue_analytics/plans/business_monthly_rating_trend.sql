-- Per business and month: reviews, mean stars and the three-month rolling mean.
WITH reviews AS (
    SELECT DISTINCT ON (review_id) * FROM review
), monthly AS (
    SELECT business_id, substring(date, 1, 7) AS month, count(*) AS reviews, sum(stars) AS s, count(stars) AS n
    FROM reviews GROUP BY 1, 2
)
SELECT business_id, month, CAST(reviews AS BIGINT) AS reviews, s / n AS mean_stars,
       sum(s) OVER w / sum(n) OVER w AS rolling_mean_stars
FROM monthly
WINDOW w AS (PARTITION BY business_id
             ORDER BY CAST(substring(month, 1, 4) AS INTEGER) * 12 + CAST(substring(month, 6, 2) AS INTEGER)
             RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
