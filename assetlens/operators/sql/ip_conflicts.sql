-- Non-loopback hosts bound to two or more devices.
WITH h AS (SELECT split_part(ip_address, '/', 1) AS host, device_fk FROM ip_addresses WHERE device_fk IS NOT NULL)
SELECT host, count(DISTINCT device_fk) AS devices, list_sort(list(DISTINCT device_fk)) AS device_pks,
       count(*) AS bindings
FROM h WHERE NOT (starts_with(host, '127.') OR host = '::1')
GROUP BY host HAVING count(DISTINCT device_fk) >= 2
