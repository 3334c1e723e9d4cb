-- uses: stored_events, live_events
WITH shares AS (
    SELECT host, (count(*) FILTER (status BETWEEN 400 AND 499) + 1) / (count(status) + 10) AS share
    FROM stored_events
    GROUP BY host
),
minutes AS (
    SELECT minute_start, host, count(status) AS requests, count(*) FILTER (status BETWEEN 400 AND 499) AS errors
    FROM live_events
    GROUP BY ALL
)
SELECT minute_start AS window_start, minutes.host, requests, errors, coalesce(share, 0.1) AS usual_share,
       (errors - requests * usual_share) / sqrt(requests * usual_share * (1 - usual_share)) AS z_score,
       round(z_score, 6) > 4 AS alert
FROM minutes
LEFT JOIN shares ON shares.host IS NOT DISTINCT FROM minutes.host
WHERE errors >= 5
