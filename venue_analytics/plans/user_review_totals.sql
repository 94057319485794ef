-- Per author: review rows (repeats included) and received rating value.
SELECT user_id,
       CAST(count(*) AS BIGINT) AS total_review_counts,
       CAST(sum(cool) + sum(stars) + sum(useful) + sum(funny) AS DOUBLE) AS total_rate_value_received
FROM review
GROUP BY user_id
