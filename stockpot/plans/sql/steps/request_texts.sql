-- uses: checked_requests
texts AS (SELECT DISTINCT coalesce(ingredients, '') AS text FROM checked_requests)
