-- uses: stored_events
WITH differences AS (
    SELECT client_ip, host, event_sec - lag(event_sec) OVER (PARTITION BY client_ip, host ORDER BY event_sec) AS gap
    FROM (SELECT DISTINCT client_ip, host, event_sec FROM stored_events)
    WHERE client_ip IS NOT NULL AND host IS NOT NULL
),
callers AS (
    SELECT client_ip, host, len(sorted) AS gaps, sorted[(gaps + 1) // 2] AS period_secs, sorted
    FROM (SELECT client_ip, host, list_sort(list(gap)) AS sorted FROM differences WHERE gap IS NOT NULL GROUP BY ALL)
)
SELECT client_ip, host, gaps, period_secs,
       len(list_filter(sorted, lambda gap: abs(gap - period_secs) <= 1)) AS regular_gaps
FROM callers
WHERE gaps >= 20 AND period_secs >= 5 AND 5 * regular_gaps >= 4 * gaps
