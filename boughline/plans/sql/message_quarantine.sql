SELECT topic, seq, topic_partition, topic_offset, reason, octet_length(msg_value)::INT AS value_bytes
FROM decoded WHERE reason IS NOT NULL
