-- uses: slices, record_texts, buckets
WITH members AS (
    SELECT slice_idx, text FROM records JOIN usable ON ner = text JOIN slices ON file_rank <= files
),
by_term AS (
    SELECT slice_idx, term, count(*) AS n FROM members NATURAL JOIN text_terms GROUP BY ALL
),
by_bucket AS (
    SELECT slice_idx, bucket, count(*) AS n FROM members NATURAL JOIN text_buckets GROUP BY ALL
)
SELECT slice_idx,
    (SELECT count(*) FROM members WHERE slice_idx = s.slice_idx) AS usable_rows,
    (SELECT count(*) FROM by_term WHERE slice_idx = s.slice_idx) AS distinct_terms,
    (SELECT count(*) FROM by_term WHERE slice_idx = s.slice_idx AND n >= 5) AS vocabulary_terms,
    (SELECT count(*) FROM by_bucket WHERE slice_idx = s.slice_idx AND n >= 5)::INT AS live_buckets,
    (
        SELECT coalesce(sum(whole.n), 0) FROM by_term own JOIN by_term whole USING (term)
        WHERE own.slice_idx = s.slice_idx AND own.n >= 5 AND whole.slice_idx = 2
    ) / (SELECT sum(n) FROM by_term WHERE slice_idx = 2) AS covered_share
FROM slices s
