-- uses: routed_requests
SELECT received_at::DATE AS day, model_id, count(*) AS requests,
    count(*) FILTER (status = 'ok') AS ok,
    count(*) FILTER (status = 'bad_request') AS bad_request,
    count(*) FILTER (status = 'no_model') AS no_model,
    (bad_request + no_model) / requests AS failure_share
FROM routed_requests
GROUP BY day, model_id
