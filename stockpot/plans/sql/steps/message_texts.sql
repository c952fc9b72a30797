-- uses: messages
texts AS (SELECT DISTINCT ner AS text FROM messages)
