-- uses: records
SELECT file_name, record_no, title, link, source, site, ner FROM records
