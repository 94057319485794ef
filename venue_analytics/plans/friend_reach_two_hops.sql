-- Per member: friends, and distinct other members within two friend hops.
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
), near AS (
    SELECT node AS u, nbr AS x FROM arcs
    UNION
    SELECT a1.node AS u, a2.nbr AS x FROM arcs a1 JOIN arcs a2 ON a1.nbr = a2.node
    WHERE a2.nbr <> a1.node
), reach AS (
    SELECT u, count(*) AS reach2 FROM near GROUP BY u
)
SELECT d.id AS user_id, CAST(d.degree AS BIGINT) AS reach1, CAST(coalesce(r.reach2, 0) AS BIGINT) AS reach2
FROM deg d LEFT JOIN reach r ON r.u = d.id
