-- uses: list_phrases, phrase_steps
SELECT list_id, phrase_count, coalesce(joined, '') AS phrases,
    coalesce(array_to_string(found, ' '), '') AS tokens, len(found)::INT AS token_count
FROM (
    SELECT list_id, count(phrase)::INT AS phrase_count,
        string_agg(phrase, ' | ' ORDER BY place) AS joined,
        list_sort(list_distinct(flatten(list(coalesce(kept_words, []))))) AS found
    FROM recipe_lists LEFT JOIN phrases USING (list_id) LEFT JOIN phrase_steps USING (phrase)
    GROUP BY list_id
)
