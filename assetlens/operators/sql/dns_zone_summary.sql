-- Records, distinct names and latest change per zone and record type.
WITH z AS (SELECT dnszone_fk, max(zone_name) AS zone_name FROM dns_records GROUP BY dnszone_fk)
SELECT r.dnszone_fk, r.type, z.zone_name, count(*) AS records, count(DISTINCT r.name) AS names,
       max(r.changed) AS latest_change
FROM dns_records r JOIN z USING (dnszone_fk)
GROUP BY r.dnszone_fk, r.type, z.zone_name
