-- uses: topic_documents
WITH sent AS (SELECT DISTINCT topic, msg_partition, msg_offset, appended_at, payload FROM topic_documents),
held AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS object
    FROM (
        SELECT unnest([1, 2]) AS stage, * FROM archived_messages
        UNION ALL BY NAME
        SELECT unnest(if(epoch(appended_at) < epoch(TIMESTAMP '2025-11-05'), [1, 2], [2])) AS stage, *
        FROM sent ANTI JOIN archived_messages USING (topic, msg_partition, msg_offset)
    )
),
entries AS (
    SELECT stage, topic, msg_partition, msg_offset, entry.key AS field, entry.value ->> '$' AS content,
           if(entry.type IN ('BIGINT', 'UBIGINT'), 'DOUBLE', entry.type) AS type
    FROM held, LATERAL json_each(object) AS entry
    QUALIFY row_number() OVER (
        PARTITION BY stage, topic, msg_partition, msg_offset, entry.key ORDER BY entry.id DESC
    ) = 1
),
contents AS (
    SELECT stage, topic, msg_partition, count(DISTINCT (field, type)) AS fields,
           count(DISTINCT msg_offset) FILTER (type = 'VARCHAR' AND (
               field = 'path' AND content ILIKE '%admin%' OR field = 'user_agent' AND content ILIKE '%probe%'
           )) AS hits
    FROM entries
    GROUP BY ALL
),
extents AS (
    SELECT stage, topic, msg_partition, count(*) AS documents, min(msg_offset) AS low, max(msg_offset) AS high
    FROM held
    GROUP BY ALL
)
SELECT stage, topic, msg_partition, documents, coalesce(hits, 0) AS hits, coalesce(fields, 0) AS fields,
       high - low + 1 - documents AS missing_offsets,
       (SELECT count(*) FROM sent
        WHERE sent.topic = extents.topic AND sent.msg_partition = extents.msg_partition AND msg_offset > high
       ) AS pending
FROM extents
LEFT JOIN contents USING (stage, topic, msg_partition)
