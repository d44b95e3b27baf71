WITH RECURSIVE blocked AS (
    SELECT missing_id, missing_id AS node_id, 0 AS depth FROM missing
    UNION ALL
    SELECT missing_id, n.node_id, depth + 1 FROM blocked b JOIN stored_nodes n ON n.parent_id = b.node_id
)
SELECT missing_id, count(DISTINCT node_id) FILTER (depth = 1) AS children,
    count(DISTINCT node_id) - 1 AS blocked_nodes, count(DISTINCT product_id) AS blocked_products
FROM blocked LEFT JOIN listed USING (node_id)
GROUP BY missing_id
