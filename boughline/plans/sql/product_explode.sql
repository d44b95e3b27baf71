SELECT product_seq, pos, product_id, parent_id, len(parent_ids)::INT AS parent_count, doc FROM links
