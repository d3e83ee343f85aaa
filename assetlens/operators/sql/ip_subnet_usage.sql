-- Distinct addresses, bindings and devices per IPv4 /24 subnet.
WITH h AS (SELECT split_part(ip_address, '/', 1) AS host, device_fk FROM ip_addresses),
v4 AS (SELECT * FROM h WHERE regexp_full_match(host,
  '(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])'))
SELECT split_part(host, '.', 1) || '.' || split_part(host, '.', 2) || '.' || split_part(host, '.', 3) || '.0/24' AS subnet,
       count(DISTINCT host) AS addresses, count(*) AS bindings, count(DISTINCT device_fk) AS devices
FROM v4 GROUP BY 1
