-- uses: stored_events
SELECT window_start, window_start + 30 AS window_end, host, count(*) AS count
FROM (SELECT host, event_sec - unnest(range(30)) AS window_start FROM stored_events WHERE status BETWEEN 400 AND 499)
GROUP BY ALL
HAVING count(*) > 15
