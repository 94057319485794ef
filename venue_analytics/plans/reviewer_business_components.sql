-- Connected groups of the author-business review graph, labelled by their least typed node.
WITH RECURSIVE links AS (
    SELECT DISTINCT 'user:' || user_id AS u, 'business:' || business_id AS b FROM review
), arcs AS (
    SELECT u AS node, b AS nbr FROM links UNION ALL SELECT b AS node, u AS nbr FROM links
), nodes AS (
    SELECT DISTINCT node AS id FROM arcs
), reach(id, label) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT a.nbr, least(r.label, a.nbr) FROM reach r JOIN arcs a ON a.node = r.id
), labels AS (
    SELECT id, min(label) AS component_id FROM reach GROUP BY id
)
SELECT split_part(id, ':', 1) AS node_type, substring(id, length(split_part(id, ':', 1)) + 2) AS node_id,
       component_id
FROM labels
