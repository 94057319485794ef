-- For each review, the figures of earlier reviews of its business and of its author.
WITH r AS (SELECT DISTINCT review_id, business_id, user_id, stars, date FROM review)
SELECT review_id,
       count(*) OVER b AS business_reviews_before,
       avg(stars) OVER b AS business_mean_stars_before,
       count(*) OVER a AS author_reviews_before,
       avg(stars) OVER a AS author_mean_stars_before,
       date_diff('day', max(CAST(date AS TIMESTAMP)) OVER a, CAST(date AS TIMESTAMP))::INT
           AS days_since_author_review
FROM r
WINDOW b AS (PARTITION BY business_id ORDER BY date GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       a AS (PARTITION BY user_id ORDER BY date GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
