-- uses: stored_events
WITH counts AS (
    SELECT monitor, group_key, window_start, count(*) AS count
    FROM (
        SELECT 'client_burst_alerts' AS monitor, client_ip AS group_key, event_sec - unnest(range(20)) AS window_start
        FROM stored_events
        UNION ALL
        SELECT 'host_error_alerts', host, event_sec - unnest(range(30))
        FROM stored_events
        WHERE status BETWEEN 400 AND 499
    )
    GROUP BY ALL
),
settings AS (
    SELECT monitor, unnest([5, 10, 15, 20, 30, 50, 100]) AS threshold
    FROM (VALUES ('client_burst_alerts'), ('host_error_alerts')) monitors(monitor)
)
SELECT settings.monitor, threshold, count(count) AS alert_windows,
       count(DISTINCT [group_key]) FILTER (count IS NOT NULL) AS alerted_keys
FROM settings
LEFT JOIN counts ON counts.monitor = settings.monitor AND count > threshold
GROUP BY ALL
