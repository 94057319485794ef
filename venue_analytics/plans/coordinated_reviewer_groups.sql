-- Authors linked by equal ratings within 72 hours at two or more businesses, and their groups.
WITH RECURSIVE ratings AS (
    SELECT DISTINCT user_id, business_id, stars, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS at
    FROM activity WHERE kind = 'review' AND user_id IS NOT NULL AND stars IS NOT NULL
    AND length(date) = 19 AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
links AS (
    SELECT a.user_id AS node, b.user_id AS other
    FROM ratings a JOIN ratings b ON a.business_id = b.business_id AND a.stars = b.stars
         AND a.user_id <> b.user_id AND abs(epoch(a.at) - epoch(b.at)) <= 72 * 3600
    GROUP BY ALL HAVING count(DISTINCT a.business_id) >= 2),
reach(id, label) AS (
    SELECT DISTINCT node, node FROM links
    UNION
    SELECT l.other, r.label FROM reach r JOIN links l ON l.node = r.id),
groups AS (SELECT id, min(label) AS group_id FROM reach GROUP BY id)
SELECT id AS user_id, group_id, count(*) OVER (PARTITION BY group_id) AS members,
       (SELECT count(*) FROM links WHERE node = id) AS partners
FROM groups
