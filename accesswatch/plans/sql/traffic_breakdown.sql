-- uses: stored_events
SELECT day_start, CAST(grouping(country, server, method, status) AS INTEGER) AS rolled_up,
       country, server, method, status,
       count(*) AS requests, avg(CAST(request_time AS DOUBLE)) AS avg_request_time
FROM stored_events
GROUP BY day_start, CUBE (country, server, method, status)
