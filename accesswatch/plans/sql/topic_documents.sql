-- DuckDB marks an invalid byte with a question mark, so real ones are hidden as U+E000 while it decodes.
SELECT topic, msg_partition, msg_offset, appended_at, value,
       translate(
           decode(CAST(replace(CAST(value AS VARCHAR), '?', '\xEE\x80\x80') AS BLOB), 'replace'),
           '?' || chr(57344),
           chr(65533) || '?'
       ) AS payload
FROM log_messages
