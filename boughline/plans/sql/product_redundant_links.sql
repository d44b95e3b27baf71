WITH compared AS (
    SELECT *, min(pos) OVER (PARTITION BY product_id, node_id) AS first_pos,
        (
            SELECT min(other.pos) FROM entries other JOIN closure USING (node_id)
            WHERE other.product_id = e.product_id AND ancestor_id = e.node_id AND distance > 0
        ) AS descendant_pos
    FROM entries e WHERE node_id IS NOT NULL
)
SELECT product_id, pos, node_id AS parent_id, if(first_pos < pos, 'repeat', 'ancestor') AS reason,
    if(first_pos < pos, first_pos, descendant_pos) AS covered_by_pos
FROM compared WHERE covered_by_pos IS NOT NULL
