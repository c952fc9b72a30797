-- uses: buckets, models
embedding_sums AS (
    SELECT model_name, text, list_reduce(
        list(embedding ORDER BY word), lambda a, b: [pair[1] + pair[2] FOR pair IN list_zip(a, b)]
    ) AS sums
    FROM text_terms JOIN words ON word = term
    GROUP BY model_name, text
),
features AS MATERIALIZED (
    SELECT model_name, text, bucket AS pos, term_count * weight AS x
    FROM text_buckets JOIN bucket_weights USING (bucket)
    UNION ALL
    SELECT model_name, text, unnest(range(100)), unnest(sums) / len(terms)
    FROM embedding_sums JOIN usable USING (text)
),
feature_norms AS MATERIALIZED (
    SELECT model_name, text, coalesce(sum(x * x), 0) AS own_norm
    FROM (SELECT unnest((SELECT list(model_name) FROM models)) AS model_name, text FROM texts)
    LEFT JOIN features USING (model_name, text)
    GROUP BY ALL
)
