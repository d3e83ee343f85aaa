-- Names whose devices all stand in one known building.
WITH RECURSIVE records AS (
  SELECT type, content, CASE WHEN name = '@' THEN lower(zone_name) ELSE lower(name || '.' || zone_name) END AS fqdn,
         regexp_replace(lower(content), '\.$', '') AS target
  FROM dns_records
),
reach AS (
  SELECT fqdn, fqdn AS node FROM records WHERE fqdn IS NOT NULL
  UNION
  SELECT reach.fqdn, target FROM reach JOIN records ON records.fqdn = node AND type = 'CNAME'
),
devices_of AS (
  SELECT DISTINCT reach.fqdn, device_pk, b.location_pk AS building_pk, b.name AS building_name
  FROM reach
  JOIN records ON records.fqdn = node AND type IN ('A', 'AAAA')
  JOIN ip_addresses ON split_part(ip_address, '/', 1) = content AND content NOT LIKE '127.%' AND content <> '::1'
  JOIN devices ON device_pk = device_fk
  LEFT JOIN locations b ON b.location_pk = calculated_building_fk AND b.kind = 'building'
)
SELECT any_value(building_pk) AS building_pk, any_value(building_name) AS building_name, fqdn, count(*) AS devices
FROM devices_of
GROUP BY fqdn
HAVING count(building_pk) = count(*) AND min(building_pk) = max(building_pk)
