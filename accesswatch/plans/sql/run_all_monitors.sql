-- uses: stream_client_burst_alerts, stream_host_error_alerts, stream_country_success_per_minute
-- uses: stream_host_latency_per_minute, stream_archive_documents
SELECT 'client_burst_alerts' AS job, window_start, window_end, client_ip AS group_key, CAST(count AS DOUBLE) AS measure
FROM stream_client_burst_alerts
UNION ALL
SELECT 'host_error_alerts', * FROM stream_host_error_alerts
UNION ALL
SELECT 'country_success_per_minute', * FROM stream_country_success_per_minute
UNION ALL
SELECT 'host_latency_per_minute', * FROM stream_host_latency_per_minute
UNION ALL
SELECT 'archive_documents', NULL, NULL, topic, count(*) FROM stream_archive_documents GROUP BY topic
