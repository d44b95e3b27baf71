SELECT seq, sent_at, node_id, parent_id, parent_id IS NULL AS is_root, doc FROM node_records
