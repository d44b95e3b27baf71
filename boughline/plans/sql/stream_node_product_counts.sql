SELECT parent_id, count(DISTINCT latest.product_id) AS products,
    count(DISTINCT l.product_id) - count(DISTINCT latest.product_id) AS former_products
FROM links l LEFT JOIN last_products latest USING (product_seq)
WHERE parent_id IS NOT NULL GROUP BY parent_id
