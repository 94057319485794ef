-- Per category: distinct listings carrying it and review rows of those listings.
WITH categories AS (
    SELECT DISTINCT business_id, unnest(list_distinct(list_filter(
               list_transform(string_split(categories, ','), lambda x: lower(trim(x))), lambda x: x <> '')))
               AS category
    FROM business
    WHERE business_id IS NOT NULL AND categories IS NOT NULL
), per_business AS (
    SELECT business_id, count(*) AS n FROM review GROUP BY business_id
)
SELECT c.category, CAST(count(*) AS BIGINT) AS businesses, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS review_rows
FROM categories c LEFT JOIN per_business p ON c.business_id = p.business_id
GROUP BY c.category
