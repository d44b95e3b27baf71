SELECT change_kind, product_seq, pos, node_seq, product_id, parent_id, at_seq FROM changes
