-- The 50 members with a review and the most friends.
WITH profile AS (
SELECT user_id, name, member_since,
       CAST(CASE WHEN friends IS NULL THEN -1 ELSE len(string_split(friends, ', ')) END AS INTEGER)
           AS friends_number,
       fans,
       CAST(useful AS BIGINT) + funny + cool AS total_rate_value_sent,
       CAST(compliment_hot AS BIGINT) + compliment_more + compliment_profile + compliment_cute
           + compliment_list + compliment_note + compliment_plain + compliment_cool
           + compliment_funny + compliment_writer + compliment_photos AS total_compliment_received
FROM reviewer
), totals AS (
SELECT user_id,
       CAST(count(*) AS BIGINT) AS total_review_counts,
       CAST(sum(cool) + sum(stars) + sum(useful) + sum(funny) AS DOUBLE) AS total_rate_value_received
FROM review
GROUP BY user_id
)
SELECT p.user_id, p.name, p.member_since, p.friends_number, p.fans, p.total_rate_value_sent,
       p.total_compliment_received, t.total_review_counts, t.total_rate_value_received
FROM profile p JOIN totals t ON p.user_id = t.user_id
ORDER BY p.friends_number DESC, p.user_id
LIMIT 50
