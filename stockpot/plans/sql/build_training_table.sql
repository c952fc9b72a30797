-- uses: record_texts, usable
SELECT file_name, record_no, title, link, source, site, ner, array_to_string(tokens, ' ') AS tokens
FROM records JOIN usable ON ner = text
