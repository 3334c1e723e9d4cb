-- uses: live_events
SELECT batch_start, minute_start AS window_start, country,
       CAST(sum(count(*)) OVER (PARTITION BY minute_start, country ORDER BY batch_start) AS BIGINT) AS count
FROM (SELECT *, CAST(floor(arrival / 900) AS BIGINT) * 900 AS batch_start FROM live_events)
WHERE status BETWEEN 200 AND 299
GROUP BY batch_start, minute_start, country
