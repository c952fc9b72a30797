-- uses: records
texts AS (SELECT DISTINCT ner AS text FROM records)
