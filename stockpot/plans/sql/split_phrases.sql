-- uses: recipe_texts, text_phrases
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY place))::INT AS phrase_no, phrase
FROM recipes JOIN phrases ON ner = text
