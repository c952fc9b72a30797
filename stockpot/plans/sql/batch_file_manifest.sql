-- uses: records
SELECT file_name,
    CASE WHEN file_rank IS NULL THEN 'ignored' WHEN objects IS NULL THEN 'broken' ELSE 'sound' END
        AS status,
    file_rank, len(objects)::INT AS records,
    try_strptime(parts.moment, '%Y%m%d_%H%M%S') AS closed_at,
    if(closed_at IS NULL, NULL, try_cast(parts.number AS BIGINT)) AS batch_index
FROM (
    SELECT file_name, regexp_extract(
        file_name, '^recipes_batch_(\d{8}_\d{6})_(\d{1,18})\.json$', ['moment', 'number']
    ) AS parts
    FROM batch_files
)
LEFT JOIN listed USING (file_name)
