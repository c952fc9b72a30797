SELECT batch_index, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    count(*)::INT AS records, (count(*) - count(ner))::INT AS null_ner,
    coalesce(sum(length(ner)), 0)::BIGINT AS ner_chars
FROM (SELECT *, (row_number() OVER (ORDER BY row_id) + 99) // 100 AS batch_index FROM recipes)
GROUP BY batch_index
