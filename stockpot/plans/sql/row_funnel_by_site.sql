-- uses: recipe_texts, usable
SELECT site, source, count(*) AS raw_rows, count(*) - count(ner) AS null_ner,
    count(ner) - count(tokens) AS no_tokens, count(*) FILTER (len(terms) = 0) AS only_stop_words,
    count(*) FILTER (len(terms) > 0) AS with_terms, count(tokens) / count(*) AS usable_share
FROM recipes LEFT JOIN usable ON ner = text
GROUP BY site, source
