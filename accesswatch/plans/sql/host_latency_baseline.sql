-- uses: stored_events
WITH RECURSIVE remaining(pass, host, value) AS (
    SELECT 0, host, CAST(request_time AS DOUBLE) FROM stored_events WHERE request_time IS NOT NULL
    UNION ALL
    SELECT pass + 1, host, value
    FROM remaining
    WHERE pass < 5
    WINDOW own AS (PARTITION BY host)
    QUALIFY min(value) OVER own = max(value) OVER own
         OR abs(value - avg(value) OVER own) <= 3 * stddev_samp(value) OVER own
)
SELECT host, count(*) FILTER (pass = 0) AS samples, count(*) FILTER (pass = 5) AS kept,
       avg(value) FILTER (pass = 5) AS baseline_mean, stddev_samp(value) FILTER (pass = 5) AS baseline_sd
FROM remaining
GROUP BY host
