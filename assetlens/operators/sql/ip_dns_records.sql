-- Per device: matched address texts, labels and record names, one entry per pair.
WITH p AS (
  SELECT i.device_fk,
         CASE WHEN contains(i.ip_address, '/') THEN i.ip_address
              WHEN contains(i.ip_address, ':') THEN i.ip_address || '/128'
              ELSE i.ip_address || '/32' END AS ip_text,
         i.label, d.name || '.' || d.zone_name AS fqdn
  FROM ip_addresses i JOIN dns_records d ON contains(d.content, split_part(i.ip_address, '/', 1))
  WHERE i.device_fk IS NOT NULL AND d.zone_name IS NOT NULL
)
SELECT device_fk, string_agg(ip_text, ' | ' ORDER BY ip_text) AS ips,
       string_agg(label, ' | ' ORDER BY label) AS labels,
       string_agg(fqdn, ' | ' ORDER BY fqdn) AS dns_records
FROM p GROUP BY device_fk
