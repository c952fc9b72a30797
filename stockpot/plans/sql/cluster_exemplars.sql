-- uses: recipe_texts, recipe_labels
SELECT model_name, cluster, side,
    (row_number() OVER (
        PARTITION BY model_name, cluster, side
        ORDER BY round(distance, 6) * if(side = 'nearest', 1, -1), row_id
    ))::INT AS place,
    row_id, title, distance
FROM (SELECT *, unnest(['nearest', 'farthest']) AS side FROM recipe_labels)
QUALIFY place <= 5
