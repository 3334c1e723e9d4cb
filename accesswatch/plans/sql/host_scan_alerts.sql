-- uses: stored_events
SELECT window_start, client_ip, count(DISTINCT host) AS hosts, count(*) AS requests,
       count(*) FILTER (status BETWEEN 400 AND 499) AS errors
FROM (SELECT client_ip, host, status, event_sec - unnest(range(30)) AS window_start FROM stored_events)
WHERE client_ip IS NOT NULL AND host IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT host) > 10
