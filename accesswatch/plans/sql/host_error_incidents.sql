-- uses: host_error_alerts
WITH steps AS (
    SELECT *, window_start > lag(window_end) OVER (PARTITION BY host ORDER BY window_start) AS breaks
    FROM host_error_alerts
),
incidents AS (
    SELECT host, min(window_start) AS incident_start, max(window_end) AS incident_end
    FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY host ORDER BY window_start) AS incident FROM steps)
    GROUP BY host, incident
),
errors AS (
    SELECT incidents.*, status, client_ip,
           count(*) OVER (PARTITION BY incidents.host, incident_start, status) AS of_status,
           count(client_ip) OVER (PARTITION BY incidents.host, incident_start, client_ip) AS of_client
    FROM incidents
    JOIN stored_events events
      ON events.host IS NOT DISTINCT FROM incidents.host AND event_sec >= incident_start AND event_sec < incident_end
    WHERE status BETWEEN 400 AND 499
)
SELECT host, incident_start, incident_end, count(*) AS errors, count(DISTINCT client_ip) AS clients,
       first(status ORDER BY of_status DESC, status) AS top_status,
       first(client_ip ORDER BY of_client DESC, client_ip) AS top_client, max(of_client) AS top_client_errors
FROM errors
GROUP BY ALL
