-- uses: recipe_and_request_texts, recipe_labels, routed_requests
WITH asked AS (
    SELECT model_name, date_trunc('week', received_at)::DATE AS week, cluster, count(*) AS times
    FROM routed_requests JOIN text_labels USING (model_name, text)
    GROUP BY ALL
)
SELECT model_name, week, requests,
    if(count(n) = 0, NULL, sum(abs(coalesce(times / requests, 0) - coalesce(n / all_rows, 0))) / 2)
        AS drift
FROM (SELECT model_name, week, sum(times)::BIGINT AS requests FROM asked GROUP BY ALL)
JOIN (SELECT model_name, node_no AS cluster FROM leaves) USING (model_name)
LEFT JOIN asked USING (model_name, week, cluster)
LEFT JOIN cluster_rows USING (model_name, cluster)
GROUP BY model_name, week, requests
