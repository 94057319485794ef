-- Per member, up to ten non-friends sharing the most friends.
WITH members AS (
    SELECT DISTINCT user_id FROM reviewer WHERE user_id IS NOT NULL
), listed AS (
    SELECT user_id AS a, unnest(string_split(friends, ', ')) AS b
    FROM reviewer WHERE user_id IS NOT NULL AND friends IS NOT NULL
), edges AS (
    SELECT DISTINCT least(a, b) AS src, greatest(a, b) AS dst
    FROM listed
    WHERE a <> b AND b NOT IN ('None', '') AND b IN (SELECT user_id FROM members)
), arcs AS (
    SELECT src AS node, dst AS nbr FROM edges UNION ALL SELECT dst AS node, src AS nbr FROM edges
), deg AS (
    SELECT m.user_id AS id, count(a.nbr) AS degree
    FROM members m LEFT JOIN arcs a ON a.node = m.user_id
    GROUP BY m.user_id
), mutual AS (
    SELECT a1.node AS u, a2.nbr AS v, count(*) AS mutual
    FROM arcs a1 JOIN arcs a2 ON a1.nbr = a2.node
    WHERE a2.nbr <> a1.node
    GROUP BY 1, 2
), candidates AS (
    SELECT m.* FROM mutual m
    WHERE NOT EXISTS (SELECT 1 FROM arcs a WHERE a.node = m.u AND a.nbr = m.v)
), ranked AS (
    SELECT u, CAST(row_number() OVER (PARTITION BY u ORDER BY mutual DESC, v) AS INTEGER) AS rank,
           v, mutual
    FROM candidates
)
SELECT u AS user_id, rank, v AS suggested_id, CAST(mutual AS BIGINT) AS mutual FROM ranked WHERE rank <= 10
