-- uses: archived_objects
WITH fields AS (
    SELECT topic, CAST(floor(epoch_us(appended_at) / 1000000) AS BIGINT) AS arrival, entry.key AS field, entry.type
    FROM archived_objects, LATERAL json_each(object) AS entry
    QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_offset, entry.key ORDER BY entry.id DESC) = 1
)
SELECT topic, field,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS documents, min(arrival) AS first_seen, max(arrival) AS last_seen
FROM fields
GROUP BY ALL
