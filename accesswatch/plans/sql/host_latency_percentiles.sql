-- uses: stored_events
SELECT hour_start, host, len(sorted) AS samples, sorted[(50 * samples + 99) // 100] AS p50,
       sorted[(95 * samples + 99) // 100] AS p95, sorted[(99 * samples + 99) // 100] AS p99, sorted[-1] AS slowest
FROM (
    SELECT hour_start, host, list_sort(list(request_time)) AS sorted
    FROM stored_events
    WHERE request_time IS NOT NULL
    GROUP BY ALL
)
