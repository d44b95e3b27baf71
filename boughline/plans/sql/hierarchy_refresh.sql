SELECT m.node_id, if(o.path IS NULL, 'attached', if(n.path IS NULL, 'detached', 'moved')) AS action,
    array_to_string(o.path, ' > ') AS old_lineage, array_to_string(n.path, ' > ') AS new_lineage,
    s.node_id IS NOT NULL AND s.parent_id IS NOT DISTINCT FROM m.parent_id AS inherited
FROM merged_nodes m
LEFT JOIN stored_nodes s ON s.node_id = m.node_id
LEFT JOIN paths o ON o.node_id = m.node_id
LEFT JOIN merged_paths n ON n.node_id = m.node_id
WHERE o.path IS DISTINCT FROM n.path
