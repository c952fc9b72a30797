-- uses: messages
arrivals AS MATERIALIZED (
    SELECT partition_no, msg_offset,
        row_number() OVER in_order AS n, max(sent_at) OVER in_order AS clock
    FROM messages
    WHERE status = 'good'
    WINDOW in_order AS (PARTITION BY partition_no ORDER BY msg_offset)
),
closes AS (
    SELECT partition_no, 0::BIGINT AS batch_index, 0::BIGINT AS opened, 0::BIGINT AS n, clock
    FROM arrivals
    WHERE n = 1
    UNION ALL
    SELECT c.partition_no, c.batch_index + 1, c.n, min(a.n), min(a.clock)
    FROM closes c
    JOIN arrivals a ON a.partition_no = c.partition_no AND a.n BETWEEN c.n + 1 AND c.n + 100
    WHERE a.n = c.n + 100 OR a.clock >= c.clock + INTERVAL 30 SECONDS
    GROUP BY c.partition_no, c.batch_index, c.n
),
batches AS (
    SELECT partition_no, msg_offset, a.clock,
        1 + count(c.batch_index) OVER (
            PARTITION BY partition_no ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS batch_index,
        CASE WHEN n - opened = 100 THEN 'count' WHEN n > opened THEN 'time' END AS close_reason
    FROM arrivals a
    LEFT JOIN closes c USING (partition_no, n)
)
