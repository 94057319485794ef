-- Within each city, the five listed businesses with the most distinct reviews.
WITH listings AS (
    SELECT business_id, min(lower(trim(city))) AS city FROM business WHERE business_id IS NOT NULL GROUP BY 1
), counts AS (
    SELECT business_id, count(DISTINCT review_id) AS reviews FROM review GROUP BY 1
), ranked AS (
    SELECT l.city, CAST(row_number() OVER (PARTITION BY l.city ORDER BY c.reviews DESC, l.business_id) AS INTEGER) AS rank,
           l.business_id, CAST(c.reviews AS BIGINT) AS reviews
    FROM listings l JOIN counts c USING (business_id)
)
SELECT * FROM ranked WHERE rank <= 5
