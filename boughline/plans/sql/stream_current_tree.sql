SELECT node_id, parent_id, path[1] AS root_id, (len(path) - 1)::INT AS depth, array_to_string(path, ' > ') AS lineage
FROM merged_nodes LEFT JOIN merged_paths USING (node_id)
