WITH relisted AS (
    SELECT product_id, unnest(list_distinct(parent_ids)) AS node_id FROM last_products
    UNION ALL
    SELECT * FROM listed ANTI JOIN last_products USING (product_id)
), earlier AS (
    SELECT product_id, node_id, path AS old_path, true AS is_old FROM listed LEFT JOIN paths USING (node_id)
), later AS (
    SELECT product_id, node_id, path AS new_path, true AS is_new FROM relisted LEFT JOIN merged_paths USING (node_id)
)
SELECT product_id, node_id AS parent_id, if(is_old AND is_new, 'changed', if(is_new, 'added', 'removed')) AS action,
    array_to_string(old_path, ' > ') AS old_lineage, array_to_string(new_path, ' > ') AS new_lineage
FROM earlier FULL JOIN later USING (product_id, node_id)
WHERE action <> 'changed' OR old_path IS DISTINCT FROM new_path
