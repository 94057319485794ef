-- Per business after dropping exact repeat tips: tips, authors, likes, first and last.
SELECT business_id, CAST(count(*) AS BIGINT) AS tips, CAST(count(DISTINCT user_id) AS BIGINT) AS authors,
       CAST(sum(compliment_count) AS BIGINT) AS likes, min(date) AS first_tip, max(date) AS last_tip
FROM (SELECT DISTINCT * FROM tip)
GROUP BY business_id
