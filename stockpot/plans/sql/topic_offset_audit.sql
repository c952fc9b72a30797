-- uses: all_messages
SELECT topic, partition_no, count(*) AS messages,
    sum(deliveries - 1)::BIGINT AS repeated_deliveries,
    min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset,
    next_offset - first_offset - messages AS missing_offsets,
    count(*) FILTER (sent_at < clock) AS late_messages, count(*) - count(record) AS bad_messages
FROM (
    SELECT *, max(sent_at) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) AS clock
    FROM all_messages
)
GROUP BY topic, partition_no
