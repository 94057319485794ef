-- Listed stars against the mean stars of distinct reviews.
WITH reviews AS (
    SELECT DISTINCT ON (review_id) * FROM review
), listings AS (
    SELECT business_id, max(stars) AS listed_stars FROM business WHERE business_id IS NOT NULL GROUP BY 1
), per_business AS (
    SELECT business_id, avg(stars) AS review_mean, count(*) AS reviews, count(stars) AS rated
    FROM reviews GROUP BY 1
)
SELECT l.business_id, l.listed_stars, p.review_mean, CAST(p.reviews AS BIGINT) AS reviews,
       p.review_mean - CAST(l.listed_stars AS DOUBLE) AS gap
FROM listings l JOIN per_business p USING (business_id)
WHERE p.rated > 0
