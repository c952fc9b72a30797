-- uses: checked_requests
texts AS (
    SELECT ner AS text FROM recipes UNION SELECT coalesce(ingredients, '') FROM checked_requests
)
