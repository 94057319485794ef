-- The 100 distinct reviews with the most useful votes.
WITH reviews AS (
    SELECT DISTINCT ON (review_id) * FROM review
)
SELECT CAST(row_number() OVER (ORDER BY useful DESC, review_id) AS INTEGER) AS rank,
       review_id, business_id, user_id, useful, stars
FROM reviews
ORDER BY rank
LIMIT 100
