-- uses: stored_events, live_events
WITH sides AS (
    SELECT false AS is_live, host, server, method, country, status, request_time FROM stored_events
    UNION ALL
    SELECT true, host, server, method, country, status, request_time FROM live_events
),
counts AS (
    SELECT host, field, category, number, count(*) FILTER (NOT is_live) AS history, count(*) FILTER (is_live) AS live
    FROM (
        SELECT is_live, host, unnest(['server', 'method', 'country', 'status', 'request_time']) AS field,
               unnest([server, method, country, CAST(status AS VARCHAR), NULL]) AS category,
               unnest([NULL, NULL, NULL, NULL, request_time]) AS number
        FROM sides
    )
    WHERE category IS NOT NULL OR number IS NOT NULL
    GROUP BY ALL
),
shares AS (
    SELECT *, nullif(sum(history) OVER whole, 0) AS all_history, nullif(sum(live) OVER whole, 0) AS all_live,
           sum(history) OVER (whole ORDER BY number) AS history_so_far,
           sum(live) OVER (whole ORDER BY number) AS live_so_far
    FROM counts
    WINDOW whole AS (PARTITION BY host, field)
)
SELECT host, field, CAST(sum(history) AS BIGINT) AS history_samples, CAST(sum(live) AS BIGINT) AS live_samples,
       if(field = 'request_time', max(abs(history_so_far / all_history - live_so_far / all_live)),
          sum(abs(history / all_history - live / all_live)) / 2) AS distance
FROM shares
GROUP BY host, field
