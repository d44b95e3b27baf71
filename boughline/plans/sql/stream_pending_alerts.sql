WITH clocked AS (
    SELECT *, max(sent_at) OVER (ORDER BY seq) AS clock, max(sent_at) OVER () AS last_clock FROM node_records
)
SELECT r.seq, r.node_id, r.parent_id, r.clock AS waiting_since, b.resolved_seq
FROM clocked r LEFT JOIN bound b ON b.seq = r.seq LEFT JOIN clocked releasing ON releasing.seq = b.resolved_seq
WHERE coalesce(releasing.clock, r.last_clock) > r.clock + INTERVAL 1 HOUR
