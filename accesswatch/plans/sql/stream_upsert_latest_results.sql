WITH messages AS (
    SELECT *, CASE WHEN json_valid(decode(value, 'replace')) THEN decode(value, 'replace') END AS message
    FROM published_updates
),
updates AS (
    SELECT *,
           epoch_ms(try_strptime(message ->> '$.window.start', '%Y-%m-%dT%H:%M:%S.%gZ')) // 1000 AS window_start,
           epoch_ms(try_strptime(message ->> '$.window.end', '%Y-%m-%dT%H:%M:%S.%gZ')) // 1000 AS window_end,
           coalesce(message ->> 'client_ip', message ->> 'host', message ->> 'country') AS group_key,
           coalesce(
               TRY_CAST(message ->> 'count' AS DOUBLE), TRY_CAST(message ->> 'avg(request_time)' AS DOUBLE)
           ) AS measure
    FROM messages
)
SELECT topic, window_start, window_end, group_key, measure
FROM updates
WHERE window_start IS NOT NULL AND window_end IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY topic, window_start, window_end, group_key
    ORDER BY appended_at DESC, msg_partition DESC, msg_offset DESC
) = 1
