-- uses: stored_events
WITH minutes AS (
    SELECT host, minute_start, count(*) AS requests, count(*) FILTER (status BETWEEN 500 AND 599) AS errors
    FROM stored_events
    WHERE status IS NOT NULL
    GROUP BY ALL
)
SELECT minute_start + 60 AS window_end, host, CAST(sum(requests) OVER long AS BIGINT) AS long_requests,
       sum(errors) OVER short / sum(requests) OVER short AS short_share,
       sum(errors) OVER long / sum(requests) OVER long AS long_share
FROM minutes
WINDOW short AS (PARTITION BY host ORDER BY minute_start RANGE 240 PRECEDING),
       long AS (PARTITION BY host ORDER BY minute_start RANGE 3540 PRECEDING)
QUALIFY long_requests >= 20 AND short_share > 0.1 AND long_share > 0.1
