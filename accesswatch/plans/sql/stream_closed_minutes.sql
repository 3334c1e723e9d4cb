-- uses: live_events
WITH accepted AS (SELECT * FROM live_events WHERE event_sec BETWEEN arrival - 300 AND arrival + 60)
SELECT minute_start AS window_start, host, count(*) AS count, avg(CAST(request_time AS DOUBLE)) AS avg_request_time
FROM accepted
WHERE minute_start + 60 <= (SELECT max(event_sec) - 600 FROM accepted)
GROUP BY ALL
