WITH RECURSIVE kept AS (
    SELECT snapshot_date, node_id, seq, parent_id
    FROM (SELECT DISTINCT sent_at::DATE AS snapshot_date FROM node_records)
    JOIN node_records ON sent_at::DATE <= snapshot_date
    QUALIFY seq = max(seq) OVER (PARTITION BY snapshot_date, node_id)
), placed AS (
    SELECT snapshot_date, node_id, node_id AS root_id, 0 AS depth FROM kept WHERE parent_id IS NULL
    UNION ALL
    SELECT c.snapshot_date, c.node_id, root_id, depth + 1
    FROM kept c JOIN placed p ON c.snapshot_date = p.snapshot_date AND c.parent_id = p.node_id
)
SELECT * FROM kept LEFT JOIN placed USING (snapshot_date, node_id)
