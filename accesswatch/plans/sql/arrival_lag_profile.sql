-- uses: live_events
SELECT period_start, server, len(lags) AS events,
       len(list_filter(lags, lambda lag: lag < 0)) AS ahead, len(list_filter(lags, lambda lag: lag > 60)) AS late,
       lags[(len(lags) + 1) // 2] AS median_lag, lags[(99 * len(lags) + 99) // 100] AS p99_lag, lags[-1] AS max_lag
FROM (
    SELECT CAST(floor(arrival / 600) AS BIGINT) * 600 AS period_start, server,
           list_sort(list(arrival - event_sec)) AS lags
    FROM live_events
    GROUP BY ALL
)
