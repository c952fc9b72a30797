all_messages AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS record
    FROM (
        SELECT topic, partition_no, msg_offset, sent_at, payload,
            try(decode(payload)) AS text, count(*) AS deliveries
        FROM topic_messages
        GROUP BY ALL
    )
)
