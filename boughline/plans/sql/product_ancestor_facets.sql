SELECT product_id, ancestor_id, min(distance) AS distance, count(*)::INT AS placements
FROM listed JOIN closure USING (node_id)
GROUP BY product_id, ancestor_id
