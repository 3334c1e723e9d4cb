-- uses: typed_messages
WITH arrivals AS (SELECT DISTINCT server, arrival FROM typed_messages WHERE source = 'topic')
SELECT *
FROM (
    SELECT *, coalesce(heard_again, (SELECT max(arrival) FROM arrivals)) - last_heard AS silent_secs
    FROM (
        SELECT server, arrival AS last_heard, lead(arrival) OVER (PARTITION BY server ORDER BY arrival) AS heard_again
        FROM arrivals
    )
)
WHERE server IS NOT NULL AND silent_secs > 120
