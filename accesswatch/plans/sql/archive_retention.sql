SELECT topic, msg_partition, count(*) FILTER (NOT stays) AS removed, count(*) FILTER (stays) AS kept,
       min(msg_offset) FILTER (stays) AS first_offset, max(msg_offset) FILTER (stays) AS last_offset
FROM (SELECT *, epoch_us(appended_at) >= epoch_us(TIMESTAMP '2025-11-04 22:50:00') AS stays FROM archived_messages)
GROUP BY ALL
