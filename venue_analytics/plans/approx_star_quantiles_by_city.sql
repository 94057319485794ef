-- Per listing city: distinct rated reviews and the star values at ranks ceil(0.5 n) and ceil(0.9 n).
WITH cities AS (
    SELECT business_id, min(lower(trim(city))) AS city
    FROM business WHERE business_id IS NOT NULL GROUP BY 1
), reviews AS (
    SELECT DISTINCT review_id, business_id, stars FROM review
), histogram AS (
    SELECT c.city, r.stars, count(*) AS n
    FROM reviews r JOIN cities c ON c.business_id = r.business_id
    WHERE r.stars IS NOT NULL
    GROUP BY 1, 2
), running AS (
    SELECT city, stars, sum(n) OVER (PARTITION BY city ORDER BY stars ROWS UNBOUNDED PRECEDING) AS upto,
           sum(n) OVER (PARTITION BY city) AS total
    FROM histogram
)
SELECT city, CAST(max(total) AS BIGINT) AS reviews,
       min(stars) FILTER (WHERE upto >= ceil(CAST(total AS DOUBLE) * 0.5)) AS p50,
       min(stars) FILTER (WHERE upto >= ceil(CAST(total AS DOUBLE) * 0.9)) AS p90
FROM running
GROUP BY city
