-- uses: host_latency_per_minute
WITH compared AS (
    SELECT window_start, host, avg_request_time, count(*) OVER baseline AS baseline_minutes,
           avg(avg_request_time) OVER baseline AS baseline_mean,
           stddev_samp(avg_request_time) OVER baseline AS baseline_sd
    FROM host_latency_per_minute
    WHERE avg_request_time IS NOT NULL
    WINDOW baseline AS (PARTITION BY host ORDER BY window_start RANGE BETWEEN 86400 PRECEDING AND 60 PRECEDING)
)
SELECT *, (avg_request_time - baseline_mean) / nullif(baseline_sd, 0) AS z_score
FROM compared
WHERE baseline_minutes >= 10 AND baseline_sd > 0.000001 AND z_score > 3
