-- uses: recipe_texts, text_phrases, phrase_steps
SELECT phrase, occurrences, without_parentheses, without_noise, without_symbols,
    coalesce(array_to_string(words, ' '), '') AS words,
    coalesce(array_to_string(kept_words, ' '), '') AS kept_words
FROM (SELECT phrase, count(*) AS occurrences FROM recipes JOIN phrases ON ner = text GROUP BY ALL)
JOIN phrase_steps USING (phrase)
