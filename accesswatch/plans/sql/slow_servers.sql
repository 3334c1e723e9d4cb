-- uses: stored_events
WITH kept AS (
    SELECT day_start, host, server, CAST(request_time AS DOUBLE) AS request_time
    FROM stored_events
    WHERE server IS NOT NULL AND host IS NOT NULL AND request_time > 0
),
expectations AS (
    SELECT day_start, host, own.server, avg(peers.request_time) AS expected
    FROM (SELECT DISTINCT day_start, host, server FROM kept) own
    JOIN kept peers USING (day_start, host)
    WHERE peers.server <> own.server
    GROUP BY ALL
)
SELECT day_start, server, count(*) AS requests, avg(request_time) AS avg_request_time,
       avg(expected) AS avg_expected_time, avg(request_time) / avg(expected) AS slowdown
FROM kept
JOIN expectations USING (day_start, host, server)
GROUP BY ALL
