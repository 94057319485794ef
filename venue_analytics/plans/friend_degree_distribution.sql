-- Members per friend count in the cleaned, undirected friend graph.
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
)
SELECT CAST(degree AS BIGINT) AS degree, CAST(count(*) AS BIGINT) AS members FROM deg GROUP BY degree
