-- Author-business pairs with two or more distinct reviews, and the change in stars.
WITH reviews AS (
    SELECT DISTINCT ON (review_id) * FROM review
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, business_id ORDER BY date, review_id) AS first_pos,
           row_number() OVER (PARTITION BY user_id, business_id ORDER BY date DESC, review_id DESC) AS last_pos
    FROM reviews
)
SELECT user_id, business_id, CAST(count(*) AS BIGINT) AS reviews, min(date) AS first_date, max(date) AS last_date,
       max(stars) FILTER (WHERE last_pos = 1) - max(stars) FILTER (WHERE first_pos = 1) AS star_change
FROM ordered
GROUP BY user_id, business_id
HAVING count(*) >= 2
