-- uses: live_events
SELECT minute_start AS window_start, host, count(DISTINCT value) AS requests
FROM live_events
GROUP BY ALL
