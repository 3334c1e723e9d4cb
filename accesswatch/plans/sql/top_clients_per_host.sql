-- uses: stored_events
WITH counts AS (
    SELECT day_start, host, client_ip, count(*) AS requests, sum(count(*)) OVER (PARTITION BY day_start, host) AS total
    FROM stored_events
    GROUP BY day_start, host, client_ip
)
SELECT day_start, host,
       CAST(row_number() OVER (PARTITION BY day_start, host ORDER BY requests DESC, client_ip) AS INTEGER) AS place,
       client_ip, requests, requests / total AS share
FROM counts
WHERE client_ip IS NOT NULL
QUALIFY place <= 5
