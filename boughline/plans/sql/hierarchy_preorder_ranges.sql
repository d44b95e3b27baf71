SELECT ancestor_id AS node_id, root_id, min(number) AS first_no, max(number) AS last_no
FROM closure
JOIN (SELECT node_id, row_number() OVER (PARTITION BY root_id ORDER BY path) AS number FROM forest) USING (node_id)
GROUP BY ancestor_id, root_id
