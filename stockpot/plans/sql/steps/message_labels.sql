-- uses: message_texts, text_labels
message_labels AS (
    SELECT model_name, partition_no, msg_offset, sent_at, link, cluster, distance
    FROM usable JOIN text_labels USING (text) JOIN messages ON ner = text
)
