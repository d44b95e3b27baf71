SELECT topic, seq, topic_partition, topic_offset, sent_at, octet_length(msg_value)::INT AS value_bytes FROM messages
