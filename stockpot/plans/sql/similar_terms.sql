-- uses: models
WITH directed AS (SELECT * FROM words WHERE list_dot_product(embedding, embedding) > 0)
SELECT model_name, word,
    (row_number() OVER (
        PARTITION BY model_name, word ORDER BY round(similarity, 6) DESC, neighbour
    ))::INT AS neighbour_rank,
    neighbour, similarity
FROM (
    SELECT model_name, a.word, b.word AS neighbour,
        list_cosine_similarity(a.embedding, b.embedding) AS similarity
    FROM directed a JOIN directed b USING (model_name)
    WHERE a.word != b.word
)
QUALIFY neighbour_rank <= 5
