-- uses: batches
SELECT partition_no, msg_offset, status, batch_index, title, link, ner
FROM messages LEFT JOIN batches USING (partition_no, msg_offset)
