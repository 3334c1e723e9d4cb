-- uses: archived_events, live_events
SELECT topic, minute_start AS window_start, host, count(*) AS count,
       avg(CAST(request_time AS DOUBLE)) AS avg_request_time,
       CASE WHEN bool_and(source = 'topic') THEN 'inserted'
            WHEN bool_or(source = 'topic') THEN 'updated'
            ELSE 'unchanged' END AS action
FROM (
    SELECT * FROM archived_events
    UNION ALL
    SELECT DISTINCT * FROM live_events ANTI JOIN archived_messages USING (topic, msg_partition, msg_offset)
)
GROUP BY topic, minute_start, host
