-- uses: stored_events
WITH failing AS (
    SELECT host, minute_start, count(*) OVER (PARTITION BY host) AS failing_minutes
    FROM (
        SELECT host, minute_start, count(*) AS requests, count(*) FILTER (status BETWEEN 500 AND 599) AS errors
        FROM stored_events
        GROUP BY ALL
    )
    WHERE errors >= 3 AND 5 * errors > requests
)
SELECT a.host AS host_a, b.host AS host_b, count(*) AS shared_minutes,
       a.failing_minutes AS minutes_a, b.failing_minutes AS minutes_b,
       count(*) / (a.failing_minutes + b.failing_minutes - count(*)) AS overlap
FROM failing a
JOIN failing b ON a.minute_start = b.minute_start AND a.host < b.host
GROUP BY a.host, b.host, a.failing_minutes, b.failing_minutes
HAVING count(*) >= 2
