-- uses: stored_events
SELECT window_start, window_start + 1800 AS window_end, server, count(*) AS count
FROM (
    SELECT server, (CAST(floor(event_sec / 300) AS BIGINT) - unnest(range(6))) * 300 AS window_start
    FROM stored_events
)
GROUP BY ALL
