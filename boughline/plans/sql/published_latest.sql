SELECT product_id, parent_id, at_seq, product_seq, node_seq,
    count(*) OVER pair AS messages, count(*) FILTER (node_seq IS NULL) OVER pair AS null_messages
FROM changes WHERE change_kind = '+I' AND parent_id IS NOT NULL
WINDOW pair AS (PARTITION BY product_id, parent_id)
QUALIFY row_number() OVER (pair ORDER BY at_seq DESC, product_seq DESC, node_seq DESC NULLS LAST) = 1
