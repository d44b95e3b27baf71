SELECT ancestor_id AS node_id, count(*) FILTER (distance = 1) AS children, count(*) - 1 AS descendants,
    count(*) FILTER (p.parent_id IS NULL) AS leaves, max(distance) AS height
FROM closure c LEFT JOIN (SELECT DISTINCT parent_id FROM stored_nodes) p ON p.parent_id = c.node_id
GROUP BY ancestor_id
