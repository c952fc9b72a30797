-- uses: batches
SELECT partition_no, count(close_reason) AS closed_batches,
    count(DISTINCT batch_index) FILTER (waited > 60) AS overdue_batches,
    count(*) - count(waited) AS pending_records,
    avg(waited) AS mean_wait_seconds, max(waited) AS max_wait_seconds
FROM (
    SELECT b.*, date_diff('microsecond', b.clock, closing.clock) / 1e6 AS waited
    FROM batches b
    LEFT JOIN (SELECT * FROM batches WHERE close_reason IS NOT NULL) closing
        USING (partition_no, batch_index)
)
GROUP BY partition_no
