-- Reviews for which a friend's earlier review of the same business exists.
WITH r AS (SELECT DISTINCT review_id, business_id, user_id, date FROM review),
listed AS (SELECT user_id AS a, unnest(string_split(friends, ', ')) AS b FROM reviewer),
known AS (SELECT a, b FROM listed WHERE a <> b AND b IN (SELECT user_id FROM reviewer)),
friend AS (SELECT a, b FROM known UNION SELECT b, a FROM known),
following AS (
    SELECT DISTINCT r.review_id FROM r JOIN friend ON friend.a = r.user_id
    JOIN r AS earlier ON earlier.business_id = r.business_id AND earlier.user_id = friend.b
                     AND earlier.date < r.date)
SELECT business_id, count(*) AS reviews, count(following.review_id) AS following,
       count(following.review_id) / count(*) AS following_share
FROM r LEFT JOIN following USING (review_id) GROUP BY business_id
