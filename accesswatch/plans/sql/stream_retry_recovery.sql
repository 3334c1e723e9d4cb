-- uses: live_events
SELECT failure.topic, failure.msg_partition, failure.msg_offset, failure.client_ip, failure.host, failure.event_sec,
       min(success.event_sec - failure.event_sec) AS recovery_secs
FROM live_events failure
LEFT JOIN (SELECT DISTINCT client_ip, host, method, event_sec FROM live_events WHERE status BETWEEN 200 AND 299) success
  ON success.client_ip = failure.client_ip AND success.host = failure.host AND success.method = failure.method
 AND success.event_sec > failure.event_sec AND success.event_sec <= failure.event_sec + 30
WHERE failure.status BETWEEN 500 AND 599
  AND failure.client_ip IS NOT NULL AND failure.host IS NOT NULL AND failure.method IS NOT NULL
GROUP BY ALL
