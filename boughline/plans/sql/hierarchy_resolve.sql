SELECT node_id, parent_id, root_id, depth, lineage FROM forest
