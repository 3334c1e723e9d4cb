-- uses: topic_documents
SELECT DISTINCT concat_ws('+', topic, msg_partition, msg_offset) AS doc_id, topic, msg_partition, msg_offset, payload
FROM topic_documents
