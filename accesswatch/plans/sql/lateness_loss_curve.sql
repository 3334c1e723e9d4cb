-- uses: live_events
WITH delays AS (
    SELECT max(event_sec) OVER (ORDER BY epoch_us(appended_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - event_sec AS delay
    FROM live_events
    WHERE event_sec <= arrival + 60
)
SELECT allowance_secs, (SELECT count(*) FROM delays) AS events,
       (SELECT count(*) FROM delays WHERE delay > allowance_secs) AS at_risk
FROM (SELECT unnest([0, 10, 60, 300, 600, 3600]) AS allowance_secs)
