-- Address records pointing at no discovered host.
SELECT dnsrecord_pk, name || '.' || zone_name AS fqdn, type, content, changed
FROM dns_records
WHERE type IN ('A', 'AAAA')
  AND content NOT IN (SELECT split_part(ip_address, '/', 1) FROM ip_addresses)
