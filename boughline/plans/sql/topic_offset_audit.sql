SELECT topic, topic_partition, count(*) AS messages,
    min(topic_offset) AS first_offset, max(topic_offset) + 1 AS next_offset,
    next_offset - first_offset - count(*) AS missing_offsets,
    count(*) FILTER (msg_value IS NULL) AS null_values, count(*) FILTER (sent_at < latest) AS out_of_order
FROM (SELECT *, max(sent_at) OVER (PARTITION BY topic, topic_partition ORDER BY topic_offset) AS latest FROM messages)
GROUP BY topic, topic_partition
