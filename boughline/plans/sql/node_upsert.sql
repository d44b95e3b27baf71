SELECT *,
    CASE
        WHEN last_seq IS NULL THEN 'kept'
        WHEN node_id IN (SELECT node_id FROM stored_nodes) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM merged_nodes
