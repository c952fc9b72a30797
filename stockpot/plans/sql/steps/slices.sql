-- uses: records
slices AS (
    SELECT slice_idx::INT AS slice_idx, greatest(1, n * (slice_idx + 1) // 3) AS files
    FROM (SELECT count(*) AS n, unnest([0, 1, 2]) AS slice_idx FROM listed)
    WHERE n > 0
)
