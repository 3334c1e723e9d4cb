-- uses: stored_events
SELECT grain, period_start, host, count(*) AS requests,
       count(*) FILTER (status BETWEEN 200 AND 299) AS count_2xx,
       count(*) FILTER (status BETWEEN 400 AND 499) AS count_4xx,
       count(*) FILTER (status BETWEEN 500 AND 599) AS count_5xx,
       count(DISTINCT client_ip) AS clients, avg(CAST(request_time AS DOUBLE)) AS avg_request_time
FROM (
    SELECT *, unnest(['minute', 'hour', 'day']) AS grain, unnest([minute_start, hour_start, day_start]) AS period_start
    FROM stored_events
)
GROUP BY ALL
