-- Review ids in more than one row, and whether all their rows agree.
SELECT review_id, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM (SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, count(*) AS n
      FROM review
      GROUP BY ALL)
GROUP BY review_id
HAVING sum(n) > 1
