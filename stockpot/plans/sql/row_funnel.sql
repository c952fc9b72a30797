-- uses: record_texts, usable
SELECT (SELECT count(*) FROM listed) AS listed_files,
    (SELECT count(*) FROM listed WHERE objects IS NULL) AS broken_files,
    count(*) AS raw_rows, count(ner) AS with_ner, count(tokens) AS usable_rows,
    count(*) FILTER (len(terms) > 0) AS with_terms
FROM records LEFT JOIN usable ON ner = text
