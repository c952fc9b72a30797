-- uses: message_labels
SELECT model_name, sent_at::DATE AS day, cluster, count(*) AS recipe_count
FROM message_labels
GROUP BY ALL
