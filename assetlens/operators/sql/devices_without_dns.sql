-- Devices with non-loopback hosts, none of which an address record names.
WITH h AS (SELECT DISTINCT device_fk, split_part(ip_address, '/', 1) AS host FROM ip_addresses
           WHERE device_fk IS NOT NULL),
h2 AS (SELECT * FROM h WHERE NOT (starts_with(host, '127.') OR host = '::1')),
named AS (SELECT DISTINCT content FROM dns_records WHERE type IN ('A', 'AAAA') AND zone_name IS NOT NULL)
SELECT device_fk, count(*) AS hosts FROM h2
GROUP BY device_fk
HAVING count(*) FILTER (WHERE host IN (SELECT content FROM named)) = 0
