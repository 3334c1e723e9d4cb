-- uses: client_burst_alerts
WITH burst_seconds AS (
    SELECT DISTINCT client_ip, unnest(range(window_start, window_end)) AS event_sec, true AS bursting
    FROM client_burst_alerts
)
SELECT window_start, host, count(*) AS count, count(bursting) AS burst_count,
       count(*) - count(bursting) > 15 AS still_alerts
FROM (
    SELECT host, bursting, event_sec - unnest(range(30)) AS window_start
    FROM stored_events
    LEFT JOIN burst_seconds USING (client_ip, event_sec)
    WHERE status BETWEEN 400 AND 499
)
GROUP BY window_start, host
HAVING count(*) > 15
