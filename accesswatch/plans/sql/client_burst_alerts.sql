-- uses: stored_events
SELECT window_start, window_start + 20 AS window_end, client_ip, count(*) AS count
FROM (SELECT client_ip, event_sec - unnest(range(20)) AS window_start FROM stored_events)
GROUP BY ALL
HAVING count(*) > 10
