SELECT topic, count(*) AS count
FROM archived_messages
GROUP BY topic
