-- uses: client_burst_alerts
WITH steps AS (
    SELECT *, window_start > lag(window_end) OVER (PARTITION BY client_ip ORDER BY window_start) AS breaks
    FROM client_burst_alerts
),
episodes AS (
    SELECT client_ip, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS alert_windows,
           max(count) AS peak_count, first(window_start ORDER BY count DESC, window_start) AS peak_start
    FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY client_ip ORDER BY window_start) AS episode FROM steps)
    GROUP BY client_ip, episode
)
SELECT episodes.*, count(*) AS requests
FROM episodes
JOIN stored_events events
  ON events.client_ip IS NOT DISTINCT FROM episodes.client_ip AND event_sec >= episode_start AND event_sec < episode_end
GROUP BY ALL
