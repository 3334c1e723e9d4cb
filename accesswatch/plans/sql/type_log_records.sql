WITH records AS (
    SELECT *,
           list_transform([status, request_time, ts_text], lambda text: CASE
               WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN trim(text)
           END) AS numbers
    FROM access_records
)
SELECT record_id, server, client_ip, method,
       TRY_CAST(trunc(TRY_CAST(numbers[1] AS DECIMAL(38, 18))) AS INTEGER) AS status,
       TRY_CAST(numbers[2] AS FLOAT) AS request_time,
       host, country,
       CAST(trunc(TRY_CAST(numbers[3] AS DECIMAL(30, 18))) AS BIGINT) AS event_sec
FROM records
