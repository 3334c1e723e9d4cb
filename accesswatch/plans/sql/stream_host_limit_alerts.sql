-- uses: live_events
WITH counts AS (
    SELECT window_start, host, count(*) AS count
    FROM (SELECT host, event_sec - unnest(range(30)) AS window_start FROM live_events WHERE status BETWEEN 400 AND 499)
    GROUP BY ALL
)
SELECT window_start, counts.host, count,
       first(coalesce(max_4xx, 15) ORDER BY valid_from DESC, coalesce(max_4xx, 15)) AS threshold
FROM counts
LEFT JOIN host_limits ON host_limits.host = counts.host AND epoch_us(valid_from) <= window_start * 1000000
GROUP BY window_start, counts.host, count
HAVING count > threshold
