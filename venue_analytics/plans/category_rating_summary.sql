-- Per category: distinct reviews of its listings and their mean stars.
WITH categories AS (
    SELECT DISTINCT business_id, unnest(list_distinct(list_filter(
               list_transform(string_split(categories, ','), lambda x: lower(trim(x))), lambda x: x <> '')))
               AS category
    FROM business
    WHERE business_id IS NOT NULL AND categories IS NOT NULL
), reviews AS (
    SELECT DISTINCT ON (review_id) * FROM review
)
SELECT c.category, CAST(count(*) AS BIGINT) AS reviews, avg(r.stars) AS mean_stars
FROM categories c JOIN reviews r ON c.business_id = r.business_id
GROUP BY c.category
