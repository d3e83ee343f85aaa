-- Address records whose content is exactly one of the device's hosts.
WITH p AS (
  SELECT i.device_fk, split_part(i.ip_address, '/', 1) AS host, d.dnsrecord_pk, d.name || '.' || d.zone_name AS fqdn
  FROM ip_addresses i JOIN dns_records d ON d.content = split_part(i.ip_address, '/', 1)
  WHERE i.device_fk IS NOT NULL AND d.type IN ('A', 'AAAA') AND d.zone_name IS NOT NULL)
SELECT device_fk, count(DISTINCT host) AS matched_hosts, count(DISTINCT dnsrecord_pk) AS records,
       string_agg(DISTINCT fqdn, ' | ' ORDER BY fqdn) AS dns_names
FROM p GROUP BY device_fk
