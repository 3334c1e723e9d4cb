-- uses: stored_events
SELECT day_start, host, count(*) AS clients, count(*) FILTER (day_start = list_min(active_days)) AS new_clients,
       count(*) FILTER (list_contains(active_days, day_start - 86400)) AS retained_clients
FROM (
    SELECT host, active_days, unnest(active_days) AS day_start
    FROM (SELECT host, client_ip, list(DISTINCT day_start) AS active_days FROM stored_events GROUP BY ALL)
    WHERE client_ip IS NOT NULL
)
GROUP BY ALL
