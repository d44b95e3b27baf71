WITH counted AS (
    SELECT p.product_id, count(f.node_id) AS placements, count(n.node_id)::INT AS waiting_parents,
        (count(l.node_id) - count(n.node_id))::INT AS unknown_parents
    FROM stored_products p
    LEFT JOIN listed l ON l.product_id = p.product_id
    LEFT JOIN stored_nodes n ON n.node_id = l.node_id
    LEFT JOIN forest f ON f.node_id = l.node_id
    GROUP BY p.product_id
)
SELECT product_id, if(waiting_parents > 0, 'waiting', if(unknown_parents > 0, 'unknown', 'no_parents')) AS reason,
    waiting_parents, unknown_parents
FROM counted WHERE placements = 0
