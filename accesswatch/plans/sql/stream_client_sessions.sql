-- uses: live_events
WITH steps AS (
    SELECT *, event_sec - lag(event_sec) OVER (PARTITION BY client_ip ORDER BY event_sec) > 300 AS breaks
    FROM live_events
    WHERE client_ip IS NOT NULL
)
SELECT client_ip, min(event_sec) AS session_start, max(event_sec) AS session_end, count(*) AS requests,
       count(*) FILTER (status BETWEEN 400 AND 599) AS errors, count(DISTINCT host) AS hosts
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY client_ip ORDER BY event_sec) AS session FROM steps)
GROUP BY client_ip, session
