-- uses: typed_messages
SELECT *, CAST(floor(event_sec / 60) AS BIGINT) * 60 AS minute_start
FROM typed_messages
WHERE source = 'archive' AND event_sec IS NOT NULL
