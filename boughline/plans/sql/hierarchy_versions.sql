SELECT seq, node_id, parent_id, resolved_seq, parent_seq, (len(path) - 1)::INT AS depth FROM versions
