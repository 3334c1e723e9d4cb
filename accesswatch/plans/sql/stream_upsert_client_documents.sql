-- uses: live_events
SELECT client_ip, concat_ws('+', topic, msg_partition, msg_offset) AS doc_id, event_sec, host, status
FROM live_events
WHERE client_ip IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY client_ip ORDER BY event_sec DESC, appended_at DESC, topic DESC, msg_partition DESC, msg_offset DESC
) = 1
