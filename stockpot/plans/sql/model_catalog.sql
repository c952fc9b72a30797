-- uses: models
SELECT model_name, model_id, loadable, if(loadable, n, NULL)::INT AS clusters
FROM folders
LEFT JOIN (SELECT model_name, count(*) AS n FROM leaves GROUP BY model_name) USING (model_name)
