-- uses: stored_events
WITH quiet_clients AS (
    SELECT window_start, client_ip, count(*) AS requests
    FROM (SELECT client_ip, event_sec - unnest(range(20)) AS window_start FROM stored_events)
    WHERE regexp_full_match(client_ip || '.', '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){4}')
    GROUP BY ALL
    HAVING count(*) <= 10
)
SELECT window_start, regexp_replace(client_ip, '[0-9]+$', '0/24') AS subnet, CAST(sum(requests) AS BIGINT) AS count,
       count(*) AS clients
FROM quiet_clients
GROUP BY ALL
HAVING sum(requests) > 30
