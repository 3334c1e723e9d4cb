-- uses: live_events
SELECT window_start, client_ip, count(*) AS count, count(*) FILTER (late) AS late_count,
       count(*) FILTER (NOT late) <= 10 AS needs_late
FROM (SELECT *, arrival - event_sec > 60 AS late, event_sec - unnest(range(20)) AS window_start FROM live_events)
GROUP BY window_start, client_ip
HAVING count(*) > 10 AND bool_or(late)
