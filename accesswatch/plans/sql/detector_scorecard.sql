-- uses: stored_events, client_burst_alerts, host_scan_alerts, periodic_clients
-- uses: coordinated_client_groups, subnet_burst_alerts
WITH quiet AS (
    SELECT window_start, client_ip, regexp_replace(client_ip, '[0-9]+$', '0/24') AS subnet
    FROM (SELECT client_ip, event_sec - unnest(range(20)) AS window_start FROM stored_events)
    WHERE regexp_full_match(client_ip || '.', '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){4}')
    GROUP BY ALL
    HAVING count(*) <= 10
),
flags AS (
    SELECT 'client_burst_alerts' AS detector, client_ip FROM client_burst_alerts
    UNION SELECT 'host_scan_alerts', client_ip FROM host_scan_alerts
    UNION SELECT 'periodic_clients', client_ip FROM periodic_clients
    UNION SELECT 'coordinated_client_groups', client_ip FROM coordinated_client_groups
    UNION SELECT 'subnet_burst_alerts', client_ip FROM quiet SEMI JOIN subnet_burst_alerts USING (window_start, subnet)
),
verdicts AS (
    SELECT client_ip, first(abusive ORDER BY labeled_at DESC, abusive DESC) AS abusive
    FROM client_labels
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY client_ip
),
judged AS (
    SELECT detector, abusive, len(detectors) = 1 AS alone,
           coalesce(if(detector = 'any', len(detectors) > 0, list_contains(detectors, detector)), false) AS hit
    FROM (VALUES ('client_burst_alerts'), ('host_scan_alerts'), ('periodic_clients'), ('coordinated_client_groups'),
                 ('subnet_burst_alerts'), ('any')) AS names(detector)
    LEFT JOIN (SELECT DISTINCT client_ip FROM stored_events WHERE client_ip IS NOT NULL) ON true
    LEFT JOIN (SELECT client_ip, list(detector) AS detectors FROM flags GROUP BY ALL) USING (client_ip)
    LEFT JOIN verdicts USING (client_ip)
)
SELECT detector, count(*) FILTER (hit) AS flagged, count(*) FILTER (hit AND abusive) AS caught,
       count(*) FILTER (hit AND NOT abusive) AS false_alarms, count(*) FILTER (abusive AND NOT hit) AS missed,
       count(*) FILTER (hit AND abusive AND alone) AS sole_catches,
       caught / nullif(caught + false_alarms, 0) AS "precision", caught / nullif(caught + missed, 0) AS recall
FROM judged
GROUP BY detector
