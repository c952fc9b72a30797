-- uses: record_texts, usable
SELECT file_name, record_no, ner, array_to_string(tokens, ' ') AS tokens
FROM records JOIN usable ON ner = text
ORDER BY file_name, record_no
LIMIT 3
