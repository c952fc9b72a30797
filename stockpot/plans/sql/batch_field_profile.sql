-- uses: records
WITH uses AS (
    SELECT file_name, entry.key AS field, entry.type AS kind FROM records, json_each(record) entry
),
required_keys AS (
    SELECT unnest(['title', 'link', 'source', 'site', 'NER']) AS field, true AS needed
)
SELECT field, coalesce(needed, false) AS required, count(DISTINCT file_name) AS files,
    count(kind) AS records, (SELECT count(*) FROM records) - count(kind) AS missing_records,
    count(*) FILTER (kind = 'VARCHAR') AS string_values,
    count(*) FILTER (kind = 'NULL') AS null_values,
    count(*) FILTER (kind NOT IN ('VARCHAR', 'NULL')) AS other_values
FROM uses FULL JOIN required_keys USING (field)
GROUP BY field, needed
