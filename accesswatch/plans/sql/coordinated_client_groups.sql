-- uses: stored_events
WITH RECURSIVE hammering AS (
    SELECT client_ip, host, minute_start
    FROM stored_events
    WHERE client_ip IS NOT NULL AND host IS NOT NULL
    GROUP BY client_ip, host, minute_start
    HAVING count(*) > 10
),
reachable(client_ip, reached) AS (
    SELECT client_ip, client_ip FROM hammering
    UNION
    SELECT reachable.client_ip, other.client_ip
    FROM reachable
    JOIN hammering own ON own.client_ip = reached
    JOIN hammering other ON other.host = own.host AND other.minute_start = own.minute_start
)
SELECT client_ip, min(reached) AS group_id, count(DISTINCT reached) AS group_size
FROM reachable
GROUP BY client_ip
HAVING group_size > 1
