-- uses: topic_documents
WITH documents AS (
    SELECT 'topic' AS source, * FROM topic_documents
    UNION ALL BY NAME
    SELECT 'archive' AS source, * FROM archived_messages
),
records AS (
    SELECT *,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS object,
           json_extract_string(object, ['status', 'request_time', '@timestamp']) AS texts,
           list_transform(texts, lambda text: CASE
               WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN trim(text)
           END) AS numbers
    FROM documents
)
SELECT source, topic, msg_partition, msg_offset, appended_at, value, object IS NOT NULL AS is_object,
       CAST(floor(epoch_us(appended_at) / 1000000) AS BIGINT) AS arrival,
       object ->> 'server' AS server, object ->> 'client_ip' AS client_ip, object ->> 'method' AS method,
       TRY_CAST(trunc(TRY_CAST(numbers[1] AS DECIMAL(38, 18))) AS INTEGER) AS status,
       TRY_CAST(numbers[2] AS FLOAT) AS request_time,
       object ->> 'host' AS host, object ->> 'country' AS country,
       CAST(trunc(TRY_CAST(numbers[3] AS DECIMAL(30, 18))) AS BIGINT) AS event_sec
FROM records
