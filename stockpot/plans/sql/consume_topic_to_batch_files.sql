-- uses: batches
SELECT partition_no, batch_index,
    strftime(max(clock), 'recipes_batch_%Y%m%d_%H%M%S_') || batch_index || '.json' AS file_name,
    count(*)::INT AS records, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    max(close_reason) AS close_reason
FROM batches
GROUP BY partition_no, batch_index
HAVING count(close_reason) = 1
