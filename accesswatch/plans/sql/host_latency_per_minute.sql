-- uses: stored_events
SELECT minute_start AS window_start, minute_start + 60 AS window_end, host,
       avg(CAST(request_time AS DOUBLE)) AS avg_request_time
FROM stored_events
GROUP BY ALL
