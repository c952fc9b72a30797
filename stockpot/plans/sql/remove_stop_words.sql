-- uses: recipe_texts, usable
SELECT row_id, coalesce(array_to_string(u.terms, ' '), '') AS terms,
    len(u.terms)::INT AS term_count, (len(tokens) - len(u.terms))::INT AS removed_count
FROM recipes JOIN usable u ON ner = text
