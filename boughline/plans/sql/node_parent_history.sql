WITH marked AS (
    SELECT *, [parent_id] IS DISTINCT FROM lag([parent_id]) OVER (PARTITION BY node_id ORDER BY seq) AS is_start
    FROM node_records
), numbered AS (
    SELECT *, (count(*) FILTER (is_start) OVER (PARTITION BY node_id ORDER BY seq))::INT AS period_no FROM marked
)
SELECT node_id, period_no, parent_id, min(seq) AS from_seq,
    lead(min(seq)) OVER (PARTITION BY node_id ORDER BY period_no) AS to_seq,
    arg_min(sent_at, seq) AS from_time, count(*) AS records
FROM numbered GROUP BY node_id, period_no, parent_id
