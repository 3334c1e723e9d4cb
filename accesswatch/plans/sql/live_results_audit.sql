-- uses: live_events
-- The monitors count every delivery of a position, and the archive holds only one.
WITH deliveries AS (
    SELECT *, row_number() OVER (PARTITION BY topic, msg_partition, msg_offset) = 1 AS archived FROM live_events
),
counted(monitor, threshold, group_key, window_start, archived) AS (
    SELECT 'client_burst_alerts', 10, client_ip, event_sec - unnest(range(20)), archived FROM deliveries
    UNION ALL
    SELECT 'host_error_alerts', 15, host, event_sec - unnest(range(30)), archived
    FROM deliveries
    WHERE status BETWEEN 400 AND 499
    UNION ALL
    SELECT 'country_success_per_minute', 0, country, minute_start, archived
    FROM deliveries
    WHERE status BETWEEN 200 AND 299
),
outcomes AS (
    SELECT monitor,
           CASE WHEN bool_and(archived) THEN 'matching'
                WHEN count(*) FILTER (archived) > threshold THEN 'differing'
                ELSE 'spurious' END AS outcome
    FROM counted
    GROUP BY monitor, threshold, group_key, window_start
    HAVING count(*) > threshold
    UNION ALL
    SELECT 'host_latency_per_minute', if(abs(live - due) > 1e-9 * abs(due), 'differing', 'matching')
    FROM (
        SELECT avg(CAST(request_time AS DOUBLE)) AS live, avg(CAST(request_time AS DOUBLE)) FILTER (archived) AS due
        FROM deliveries
        GROUP BY host, minute_start
    )
)
SELECT monitor, count(*) FILTER (outcome = 'matching') AS matching,
       count(*) FILTER (outcome = 'differing') AS differing, CAST(0 AS BIGINT) AS missing,
       count(*) FILTER (outcome = 'spurious') AS spurious
FROM (
    VALUES ('client_burst_alerts'), ('host_error_alerts'), ('country_success_per_minute'), ('host_latency_per_minute')
) monitors(monitor)
LEFT JOIN outcomes USING (monitor)
GROUP BY monitor
