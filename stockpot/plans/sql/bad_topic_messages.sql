-- uses: all_messages
SELECT partition_no, msg_offset, sent_at,
    CASE WHEN payload IS NULL OR text = '' THEN 'empty'
        WHEN text IS NULL THEN 'not_utf8'
        WHEN regexp_matches(text, '^\s*\{') THEN 'damaged_object'
        ELSE 'not_an_object' END AS problem,
    coalesce(octet_length(payload), 0)::INT AS payload_bytes
FROM all_messages
WHERE topic = 'recipe_topic' AND record IS NULL
