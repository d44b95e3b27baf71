SELECT seq, node_id, path[1] AS root_id, (len(path) - 1)::INT AS depth, array_to_string(path, ' > ') AS lineage, display
FROM versions
