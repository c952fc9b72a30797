-- uses: batches
SELECT partition_no, msg_offset, batch_index, close_reason FROM batches
