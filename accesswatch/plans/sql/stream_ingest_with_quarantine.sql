-- uses: typed_messages
SELECT DISTINCT topic, msg_partition, msg_offset,
       CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
            WHEN NOT is_object THEN 'not_object'
            WHEN event_sec IS NULL THEN 'bad_time'
            WHEN status IS NULL THEN 'bad_status'
            ELSE 'ok' END AS verdict,
       CASE WHEN verdict = 'ok' THEN CAST(floor(event_sec / 86400) AS BIGINT) * 86400 END AS day_start
FROM typed_messages
WHERE source = 'topic'
