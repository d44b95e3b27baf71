SELECT node_id, seq, parent_id, doc, sent_at + INTERVAL 24 HOUR AS expires_at
FROM last_nodes WHERE expires_at > (SELECT max(sent_at) FROM node_records)
