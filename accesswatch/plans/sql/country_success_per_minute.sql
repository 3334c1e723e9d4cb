-- uses: stored_events
SELECT minute_start AS window_start, minute_start + 60 AS window_end, country, count(*) AS count
FROM stored_events
WHERE status BETWEEN 200 AND 299
GROUP BY ALL
