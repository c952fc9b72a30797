-- uses: recipe_texts, usable
SELECT term, count(*) AS recipe_count,
    count(*) / (SELECT count(*) FROM recipes JOIN usable ON ner = text) AS recipe_share,
    rank() OVER (ORDER BY count(*) DESC) AS frequency_rank
FROM recipes JOIN text_terms ON ner = text
GROUP BY term
HAVING count(*) >= 5
