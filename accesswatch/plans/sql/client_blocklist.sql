-- uses: client_burst_episodes, burst_client_networks
WITH offences AS (
    SELECT client_ip, episode_start, episode_end,
           count(*) OVER (PARTITION BY client_ip ORDER BY episode_start RANGE 86400 PRECEDING) - 1 AS earlier
    FROM client_burst_episodes
    JOIN burst_client_networks USING (client_ip)
    WHERE NOT trusted
),
steps AS (
    SELECT client_ip, episode_start + 20 AS since,
           episode_end + CAST(least(600 * pow(2, least(earlier, 20)), 86400) AS BIGINT) AS until,
           since > max(until) OVER (
               PARTITION BY client_ip ORDER BY episode_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS breaks
    FROM offences
),
bans AS (
    SELECT client_ip, min(since) AS banned_from, max(until) AS banned_until, count(*) AS episodes
    FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY client_ip ORDER BY since) AS ban FROM steps)
    GROUP BY client_ip, ban
)
SELECT bans.*, count(event_sec) AS blocked_requests, count(*) FILTER (status BETWEEN 200 AND 299) AS blocked_successes
FROM bans
LEFT JOIN stored_events events
  ON events.client_ip = bans.client_ip AND event_sec >= banned_from AND event_sec < banned_until
GROUP BY ALL
