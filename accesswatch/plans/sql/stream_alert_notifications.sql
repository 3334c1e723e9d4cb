-- uses: live_events
WITH RECURSIVE trips AS (
    SELECT DISTINCT client_ip, arrival
    FROM (SELECT client_ip, arrival, event_sec - unnest(range(20)) AS window_start FROM live_events)
    QUALIFY count(*) OVER (PARTITION BY client_ip, window_start ORDER BY arrival) > 10
),
notices(client_ip, notified_sec, notice_no) AS (
    SELECT client_ip, min(arrival), CAST(1 AS BIGINT) FROM trips GROUP BY client_ip
    UNION ALL
    SELECT notices.client_ip, min(arrival), notice_no + 1
    FROM notices
    JOIN trips ON trips.client_ip IS NOT DISTINCT FROM notices.client_ip AND arrival >= notified_sec + 300
    GROUP BY notices.client_ip, notice_no
)
SELECT * FROM notices
