-- uses: stream_archive_documents
SELECT concat_ws('+', topic, msg_partition, msg_offset) AS doc_id, topic, msg_partition, msg_offset, payload,
       'stored' AS origin
FROM archived_messages
UNION ALL
SELECT *, 'added'
FROM stream_archive_documents
ANTI JOIN archived_messages USING (topic, msg_partition, msg_offset)
