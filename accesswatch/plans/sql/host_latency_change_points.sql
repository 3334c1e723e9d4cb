-- uses: stored_events
WITH series AS (
    SELECT host, hour_start, avg(ln(CAST(request_time AS DOUBLE))) AS level
    FROM stored_events
    WHERE host IS NOT NULL AND request_time > 0
    GROUP BY ALL
),
splits AS (
    SELECT host, count(*) OVER (PARTITION BY host) AS hours, hour_start AS change_hour,
           exp(avg(level) OVER earlier) AS level_before, exp(avg(level) OVER later) AS level_after,
           var_pop(level) OVER earlier * count(*) OVER earlier
           + var_pop(level) OVER later * count(*) OVER later AS error
    FROM series
    WINDOW earlier AS (PARTITION BY host ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY host ORDER BY hour_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY count(*) OVER earlier >= 6 AND count(*) OVER later >= 6
)
SELECT * EXCLUDE (error)
FROM (SELECT * FROM splits QUALIFY error <= min(error) OVER (PARTITION BY host) + 1e-9)
QUALIFY change_hour = min(change_hour) OVER (PARTITION BY host)
