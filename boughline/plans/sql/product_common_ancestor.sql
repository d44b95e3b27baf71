SELECT product_id, root_id, count(*)::INT AS placements, ancestor_id AS common_id, ancestor_depth AS common_depth
FROM listed JOIN closure USING (node_id)
GROUP BY product_id, root_id, ancestor_id, ancestor_depth
QUALIFY row_number() OVER (PARTITION BY product_id, root_id ORDER BY count(*) DESC, ancestor_depth DESC) = 1
