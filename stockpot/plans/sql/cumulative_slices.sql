-- uses: slices
SELECT slice_idx, files, max(file_name) AS last_file, count(record) AS records,
    count(*) FILTER (json_exists(record, 'NER')) > 0 AS has_ner
FROM slices
JOIN listed ON listed.file_rank <= files
LEFT JOIN records USING (file_name)
GROUP BY slice_idx, files
