-- Per business and star value: distinct reviews.
WITH reviews AS (
    SELECT DISTINCT ON (review_id) * FROM review
)
SELECT business_id, stars, CAST(count(*) AS BIGINT) AS reviews FROM reviews GROUP BY business_id, stars
