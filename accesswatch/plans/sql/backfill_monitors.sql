-- uses: archived_events
SELECT topic, 'client_burst_alerts' AS monitor, window_start, window_start + 20 AS window_end,
       client_ip AS group_key, CAST(count(*) AS DOUBLE) AS measure
FROM (SELECT topic, client_ip, event_sec - unnest(range(20)) AS window_start FROM archived_events)
GROUP BY ALL
HAVING count(*) > 10
UNION ALL
SELECT topic, 'host_error_alerts', window_start, window_start + 30, host, count(*)
FROM (SELECT topic, host, status, event_sec - unnest(range(30)) AS window_start FROM archived_events)
WHERE status BETWEEN 400 AND 499
GROUP BY ALL
HAVING count(*) > 15
UNION ALL
SELECT topic, 'country_success_per_minute', minute_start, minute_start + 60, country, count(*)
FROM archived_events
WHERE status BETWEEN 200 AND 299
GROUP BY ALL
UNION ALL
SELECT topic, 'host_latency_per_minute', minute_start, minute_start + 60, host, avg(CAST(request_time AS DOUBLE))
FROM archived_events
GROUP BY ALL
