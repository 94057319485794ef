-- Businesses with at least 0.95% of all review rows, their rows and share (exact counts).
WITH counts AS (
    SELECT business_id, count(*) AS rows FROM review WHERE business_id IS NOT NULL GROUP BY 1
)
SELECT business_id, CAST(rows AS BIGINT) AS rows,
       CAST(rows AS DOUBLE) / (SELECT count(*) FROM review) AS share
FROM counts
WHERE rows >= 0.0095 * (SELECT count(*) FROM review)
