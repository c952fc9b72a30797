WITH cells AS (
    SELECT file_name, generate_subscripts(found, 1) AS place, unnest(found) AS ended
    FROM (
        SELECT file_name,
            regexp_extract_all(content || chr(10), '(?:"(?:[^"]|"")*"\r?|[^,\n]*)[,\n]') AS found
        FROM csv_files
    )
),
lines AS (
    SELECT file_name, line_no, string_agg(ended, '' ORDER BY place) AS line,
        list(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) ORDER BY place) AS cells
    FROM (
        SELECT *, regexp_replace(ended, '(,|\r?\n)$', '') AS raw,
            count(*) FILTER (NOT ends_with(ended, ',')) OVER (
                PARTITION BY file_name ORDER BY place
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS line_no
        FROM cells
    )
    GROUP BY file_name, line_no
)
SELECT file_name, picked[1] AS title, picked[2] AS directions, picked[3] AS link,
    picked[4] AS source, picked[5] AS site, picked[6] AS ner
FROM (
    SELECT file_name, [
        record.cells[len(header.cells) + 1 - list_position(list_reverse(header.cells), name)]
        FOR name IN ['title', 'directions', 'link', 'source', 'site', 'NER']
    ] AS picked
    FROM lines record JOIN lines header USING (file_name)
    WHERE header.line_no = 0 AND record.line_no > 0 AND NOT regexp_full_match(record.line, '\r?\n')
)
