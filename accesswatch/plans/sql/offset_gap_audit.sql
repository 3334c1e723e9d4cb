WITH positions AS (
    SELECT topic, msg_partition, msg_offset FROM log_messages
    UNION
    SELECT topic, msg_partition, msg_offset FROM archived_messages
)
SELECT topic, msg_partition, previous + 1 AS gap_start, msg_offset - 1 AS gap_end, msg_offset - previous - 1 AS missing
FROM (SELECT *, lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS previous FROM positions)
WHERE msg_offset - previous > 1
