-- uses: archived_objects
SELECT *
FROM (
    SELECT concat_ws('+', topic, msg_partition, msg_offset) AS doc_id,
           CASE WHEN json_type(object, 'client_ip') = 'VARCHAR' THEN object ->> 'client_ip' END AS client_ip,
           CASE WHEN json_type(object, 'path') = 'VARCHAR' THEN object ->> 'path' END AS path,
           CASE WHEN json_type(object, 'user_agent') = 'VARCHAR' THEN object ->> 'user_agent' END AS user_agent,
           CASE WHEN json_type(object, '$.upstream.tries') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(object ->> '$.upstream.tries' AS BIGINT) END AS upstream_tries
    FROM archived_objects
)
WHERE path ILIKE '%admin%' OR user_agent ILIKE '%probe%'
