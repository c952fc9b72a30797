-- uses: message_texts, buckets
SELECT bucket, count(*) AS doc_freq,
    if(doc_freq >= 5,
        ln((SELECT count(*) + 1 FROM messages JOIN usable ON ner = text) / (doc_freq + 1)), 0
    ) AS idf
FROM messages JOIN text_buckets ON ner = text
GROUP BY bucket
