-- uses: stream_archive_documents
WITH positions AS (
    SELECT topic, msg_partition, msg_offset, sent.doc_id IS NOT NULL AS in_topic,
           stored.appended_at IS NOT NULL AS in_archive, sent.payload IS NOT DISTINCT FROM stored.payload AS same,
           max(stored.msg_offset) OVER (PARTITION BY topic, msg_partition) AS archived_to
    FROM stream_archive_documents sent
    FULL JOIN archived_messages stored USING (topic, msg_partition, msg_offset)
)
SELECT topic, msg_partition,
       count(*) FILTER (in_topic AND in_archive AND same) AS matching,
       count(*) FILTER (in_topic AND in_archive AND NOT same) AS differing,
       count(*) FILTER (NOT in_archive AND msg_offset < archived_to) AS missed,
       count(*) FILTER (NOT in_archive AND (archived_to IS NULL OR msg_offset > archived_to)) AS pending,
       count(*) FILTER (NOT in_topic) AS archive_only
FROM positions
GROUP BY ALL
