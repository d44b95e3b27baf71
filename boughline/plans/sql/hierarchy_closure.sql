SELECT ancestor_id, node_id, distance, ancestor_depth FROM closure
