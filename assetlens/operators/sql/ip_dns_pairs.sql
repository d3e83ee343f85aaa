-- Every address row and DNS record whose content contains the host part.
SELECT i.ipaddress_pk, d.dnsrecord_pk, i.device_fk, split_part(i.ip_address, '/', 1) AS host,
       d.content = split_part(i.ip_address, '/', 1) AS whole_match
FROM ip_addresses i JOIN dns_records d ON contains(d.content, split_part(i.ip_address, '/', 1))
