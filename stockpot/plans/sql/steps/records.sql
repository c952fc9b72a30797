listed AS MATERIALIZED (
    SELECT file_name, content, row_number() OVER (ORDER BY file_name) AS file_rank,
        CASE WHEN len([1 FOR item IN items IF json_type(item) = 'OBJECT']) = len(items)
            THEN items END AS objects
    FROM (
        SELECT *, CASE WHEN json_valid(content) THEN
            if(json_type(content) = 'ARRAY', json_extract(content, '$[*]'), [content::JSON])
        END AS items
        FROM batch_files
        WHERE ends_with(file_name, '.json')
    )
),
records AS MATERIALIZED (
    SELECT *, record ->> 'title' AS title, record ->> 'link' AS link,
        record ->> 'source' AS source, record ->> 'site' AS site, record ->> 'NER' AS ner
    FROM (
        SELECT file_name, file_rank, generate_subscripts(objects, 1)::INT AS record_no,
            unnest(objects) AS record
        FROM listed
    )
)
