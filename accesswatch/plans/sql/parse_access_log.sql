-- uses: typed_messages
SELECT topic, msg_partition, msg_offset, server, client_ip, method, status, request_time, host, country, event_sec
FROM typed_messages
WHERE source = 'topic'
