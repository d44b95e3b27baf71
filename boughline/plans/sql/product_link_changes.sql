WITH compared AS (
    SELECT *, lag(parent_ids, 1, []) OVER (PARTITION BY product_id ORDER BY product_seq) AS previous
    FROM product_records
)
SELECT product_seq, parent_id, product_id, if(list_contains(parent_ids, parent_id), 'added', 'removed') AS action
FROM (SELECT *, unnest(list_distinct(parent_ids || previous)) AS parent_id FROM compared)
WHERE list_contains(parent_ids, parent_id) <> list_contains(previous, parent_id)
