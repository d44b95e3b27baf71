SELECT product_id, len(parent_ids)::INT AS parent_count, doc, sent_at AS written_at, product_seq AS last_seq
FROM last_products
UNION ALL
SELECT product_id, coalesce(len(parent_ids), 0)::INT, doc, written_at AT TIME ZONE 'UTC', NULL
FROM stored_products ANTI JOIN last_products USING (product_id)
