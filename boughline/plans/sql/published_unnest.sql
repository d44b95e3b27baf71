WITH members AS (
    SELECT seq AS node_seq, node_id AS parent_id, unnest(chain) AS seq,
        (len(chain) - generate_subscripts(chain, 1))::INT AS hop
    FROM versions
)
SELECT product_seq, pos, node_seq, hop, product_id, n.node_id AS ancestor_id,
    if(json_type(n.doc, 'name') = 'VARCHAR', n.doc ->> 'name', NULL) AS ancestor_name
FROM links JOIN members USING (parent_id) JOIN node_records n USING (seq)
