-- Per author: distinct reviews and businesses, first and last date, days between.
WITH reviews AS (
    SELECT DISTINCT ON (review_id) * FROM review
)
SELECT user_id, CAST(count(*) AS BIGINT) AS reviews, CAST(count(DISTINCT business_id) AS BIGINT) AS businesses,
       min(date) AS first_review, max(date) AS last_review,
       CAST(date_diff('day', CAST(substring(min(date), 1, 10) AS DATE),
                      CAST(substring(max(date), 1, 10) AS DATE)) AS INTEGER) AS active_days
FROM reviews
GROUP BY user_id
