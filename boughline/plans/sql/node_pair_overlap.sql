WITH sized AS (SELECT *, count(*) OVER (PARTITION BY node_id) AS products FROM listed)
SELECT a.node_id AS node_a, b.node_id AS node_b, count(*) AS shared_products,
    a.products AS products_a, b.products AS products_b, count(*) / (a.products + b.products - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.product_id = b.product_id AND a.node_id < b.node_id
GROUP BY a.node_id, b.node_id, a.products, b.products HAVING count(*) > 1
