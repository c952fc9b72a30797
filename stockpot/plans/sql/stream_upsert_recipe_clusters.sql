-- uses: message_labels
SELECT model_name, link, partition_no, msg_offset, sent_at, cluster
FROM message_labels
WHERE link != ''
QUALIFY row_number() OVER (
    PARTITION BY model_name, link ORDER BY sent_at DESC, partition_no DESC, msg_offset DESC
) = 1
