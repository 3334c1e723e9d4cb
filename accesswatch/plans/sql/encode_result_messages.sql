-- uses: client_burst_alerts, host_error_alerts, country_success_per_minute
WITH results(monitor, key_name, window_start, window_end, group_key, count) AS (
    SELECT 'client_burst_alerts', 'client_ip', * FROM client_burst_alerts
    UNION ALL
    SELECT 'host_error_alerts', 'host', * FROM host_error_alerts
    UNION ALL
    SELECT 'country_success_per_minute', 'country', * FROM country_success_per_minute
)
SELECT monitor,
       '{"window":{"start":"' || strftime(make_timestamp(window_start * 1000000), '%Y-%m-%dT%H:%M:%S.000Z')
       || '","end":"' || strftime(make_timestamp(window_end * 1000000), '%Y-%m-%dT%H:%M:%S.000Z') || '"}'
       || coalesce(',"' || key_name || '":' || to_json(group_key), '')
       || ',"count":' || count || '}' AS value
FROM results
