-- uses: stored_events
WITH hourly AS (
    SELECT hour_start, country, count(*) AS successes FROM stored_events WHERE status BETWEEN 200 AND 299 GROUP BY ALL
)
SELECT earlier.hour_start + 86400 AS hour_start, earlier.country, coalesce(later.successes, 0) AS count,
       earlier.successes AS previous_count
FROM hourly earlier
LEFT JOIN hourly later
  ON later.hour_start = earlier.hour_start + 86400 AND later.country IS NOT DISTINCT FROM earlier.country
WHERE earlier.hour_start + 86400 IN (SELECT hour_start FROM stored_events)
  AND earlier.successes >= 5 AND 2 * coalesce(later.successes, 0) < earlier.successes
