-- uses: type_log_records
SELECT *,
       CAST(floor(event_sec / 60) AS BIGINT) * 60 AS minute_start,
       CAST(floor(event_sec / 3600) AS BIGINT) * 3600 AS hour_start,
       CAST(floor(event_sec / 86400) AS BIGINT) * 86400 AS day_start
FROM type_log_records
WHERE event_sec IS NOT NULL
