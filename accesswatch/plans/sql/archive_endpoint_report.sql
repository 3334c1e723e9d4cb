-- uses: archived_objects, typed_messages
SELECT host,
       array_to_string(list_transform(string_split(split_part(object ->> 'path', '?', 1), '/'), lambda segment, place:
           if(place = 1, segment, regexp_replace(
               segment, '^(?:[0-9]+|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,})(\.[a-z]\w*)?$',
               '{id}\1', 'i'
           ))
       ), '/') AS endpoint,
       count(*) AS requests, count(*) FILTER (status BETWEEN 400 AND 599) AS errors,
       avg(CAST(request_time AS DOUBLE)) AS avg_request_time,
       avg(TRY_CAST(object ->> 'bytes_sent' AS DOUBLE)) AS avg_bytes_sent,
       avg(CASE object ->> 'cached' WHEN 'true' THEN 1 WHEN 'false' THEN 0 END) AS cached_share
FROM archived_objects
JOIN typed_messages USING (topic, msg_partition, msg_offset)
WHERE source = 'archive' AND (object ->> 'path') IS NOT NULL
GROUP BY ALL
