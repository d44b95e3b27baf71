SELECT seq, node_id, resolved_seq, parent_seq, array_to_string(path, ' > ') AS lineage FROM versions
