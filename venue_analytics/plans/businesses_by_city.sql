-- Listings per state and normalised city: distinct ids, open ones, mean listed stars.
-- Ids listed twice must agree on city, state, is_open and stars for this to be exact.
WITH listings AS (
    SELECT DISTINCT ON (business_id) business_id, state, lower(trim(city)) AS city, is_open, stars
    FROM business
    WHERE business_id IS NOT NULL
)
SELECT state, city, CAST(count(*) AS BIGINT) AS businesses,
       CAST(count(*) FILTER (WHERE is_open = 1) AS BIGINT) AS open_businesses,
       avg(stars) AS mean_stars
FROM listings
GROUP BY state, city
