-- Business pairs sharing at least five distinct authors, with their Jaccard similarity.
WITH links AS (
    SELECT DISTINCT business_id AS it, user_id AS m FROM review
), sizes AS (
    SELECT it, count(*) AS n FROM links GROUP BY it
), shared AS (
    SELECT l1.it AS a, l2.it AS b, count(*) AS shared
    FROM links l1 JOIN links l2 ON l1.m = l2.m AND l1.it < l2.it
    GROUP BY 1, 2
    HAVING count(*) >= 5
)
SELECT s.a AS business_a, s.b AS business_b, CAST(s.shared AS BIGINT) AS shared,
       s.shared / (sa.n + sb.n - s.shared) AS jaccard
FROM shared s JOIN sizes sa ON sa.it = s.a JOIN sizes sb ON sb.it = s.b
