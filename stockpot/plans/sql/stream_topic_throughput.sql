-- uses: messages
SELECT partition_no, date_trunc('minute', sent_at) AS minute_start, count(*) AS messages,
    count(*) FILTER (status = 'bad') AS bad_messages,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes, max(msg_offset) AS last_offset
FROM messages
GROUP BY ALL
