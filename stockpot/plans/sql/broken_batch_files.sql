-- uses: records
SELECT file_name, strlen(content) AS file_bytes FROM listed WHERE objects IS NULL
