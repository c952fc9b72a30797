-- uses: recipe_idf
SELECT bucket, doc_freq, idf FROM recipe_idf
