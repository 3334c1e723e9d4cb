-- uses: stored_events
WITH seconds AS (
    SELECT server, sec, count(*) AS requests
    FROM (
        SELECT server,
               CAST(if(request_time BETWEEN 0 AND 86400, floor(request_time), 0) AS BIGINT) AS duration,
               event_sec - unnest(range(duration + 1)) AS sec
        FROM stored_events
    )
    GROUP BY ALL
)
SELECT server, max(requests) AS peak_requests, first(sec ORDER BY requests DESC, sec) AS peak_sec, count(*) AS busy_secs
FROM seconds
GROUP BY server
