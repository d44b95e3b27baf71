SELECT product_seq, pos, product_id, l.parent_id, root_id, depth, lineage
FROM links l LEFT JOIN forest f ON f.node_id = l.parent_id
