-- uses: all_messages
messages AS (
    SELECT partition_no, msg_offset, sent_at, payload,
        if(record IS NULL, 'bad', 'good') AS status,
        record ->> 'title' AS title, record ->> 'link' AS link, record ->> 'source' AS source,
        record ->> 'site' AS site, record ->> 'NER' AS ner
    FROM all_messages
    WHERE topic = 'recipe_topic'
)
