-- uses: client_burst_alerts
WITH clients AS (
    SELECT client_ip, count(*) AS alert_windows, max(count) AS peak_count
    FROM client_burst_alerts
    WHERE client_ip IS NOT NULL
    GROUP BY client_ip
),
addresses AS (
    SELECT address,
           array_to_string(
               [lpad(bin(TRY_CAST(octet AS INTEGER)), 8, '0') FOR octet IN string_split(address, '.')], ''
           ) AS bits
    FROM (SELECT client_ip AS address FROM clients UNION SELECT split_part(cidr, '/', 1) FROM network_ranges)
    WHERE regexp_full_match(address || '.', '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){4}')
),
ranges AS (
    SELECT bits, TRY_CAST(split_part(cidr, '/', 2) AS INTEGER) AS prefix_length, network_name, is_trusted
    FROM network_ranges
    JOIN addresses ON address = split_part(cidr, '/', 1)
    WHERE regexp_full_match(cidr, '[^/]+/(3[0-2]|[12]?[0-9])')
)
SELECT client_ip, alert_windows, peak_count, prefix_length, network_name, coalesce(is_trusted, false) AS trusted
FROM clients
LEFT JOIN addresses ON address = client_ip
LEFT JOIN ranges ON starts_with(addresses.bits, left(ranges.bits, prefix_length))
QUALIFY row_number() OVER (
    PARTITION BY client_ip ORDER BY prefix_length DESC, trusted DESC, network_name NULLS LAST
) = 1
