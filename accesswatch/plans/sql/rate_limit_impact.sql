-- uses: stored_events
WITH histories AS (
    SELECT client_ip, count(*) AS requests,
           list({sec: event_sec, tokens: 10::DOUBLE, refusals: []::BIGINT[]} ORDER BY event_sec) AS steps
    FROM stored_events
    WHERE client_ip IS NOT NULL
    GROUP BY client_ip
),
outcomes AS (
    SELECT client_ip, requests,
           list_reduce(list_prepend(steps[1], steps), lambda bucket, step: CASE
               WHEN bucket.tokens + (step.sec - bucket.sec) / 2 >= 1
               THEN {sec: step.sec, tokens: least(10, bucket.tokens + (step.sec - bucket.sec) / 2) - 1,
                     refusals: bucket.refusals}
               ELSE {sec: step.sec, tokens: bucket.tokens + (step.sec - bucket.sec) / 2,
                     refusals: list_append(bucket.refusals, step.sec)}
           END).refusals AS refusals
    FROM histories
)
SELECT client_ip, requests, len(refusals) AS refused, refusals[1] AS first_refused_sec, refusals[-1] AS last_refused_sec
FROM outcomes
WHERE len(refusals) > 0
