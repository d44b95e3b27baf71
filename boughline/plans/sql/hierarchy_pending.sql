SELECT seq, node_id, parent_id, sent_at,
    if(parent_id IN (SELECT node_id FROM node_records), 'parent_pending', 'parent_unknown') AS reason,
    node_id IN (SELECT node_id FROM timed) AS id_resolved
FROM node_records ANTI JOIN timed USING (seq)
