-- uses: message_labels
SELECT model_name, partition_no, msg_offset, link, cluster, distance FROM message_labels
