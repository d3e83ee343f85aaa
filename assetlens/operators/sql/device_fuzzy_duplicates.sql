-- Pairs of device records that agree on two of name, serial and host, by comparing all records.
WITH bound AS (
  SELECT device_fk, split_part(ip_address, '/', 1) AS h FROM ip_addresses
  UNION ALL SELECT device_pk, split_part(unnest(addresses), '/', 1) FROM staged_devices
),
hosts AS (
  SELECT device_fk, list(DISTINCT h) AS hosts FROM bound
  WHERE h <> '' AND h NOT LIKE '127.%' AND h NOT IN ('::1', '192.0.2.10') GROUP BY device_fk
),
r AS (
  SELECT d.device_pk, nullif(lower(regexp_replace(split_part(name, '.', 1), '^\s+|\s+$', '', 'g')), '') AS name,
         nullif(upper(ltrim(regexp_replace(serial_no, '^\s+|\s+$', '', 'g'), '0')), '') AS serial,
         coalesce(hosts, []) AS hosts
  FROM (SELECT device_pk, name, serial_no FROM devices UNION ALL SELECT device_pk, name, serial_no FROM staged_devices) d
  LEFT JOIN hosts h ON h.device_fk = d.device_pk
),
pairs AS (
  SELECT a.device_pk AS device_a, b.device_pk AS device_b,
         -- equal up to some place, and from there on with one character replaced or left out on either side
         coalesce(len(list_filter(range(1, greatest(length(a.name), length(b.name)) + 1), lambda i:
           a.name[:i - 1] = b.name[:i - 1] AND (a.name[i + 1:] = b.name[i + 1:] OR a.name[i:] = b.name[i + 1:] OR a.name[i + 1:] = b.name[i:]))) > 0, false) AS same_name,
         coalesce(a.serial = b.serial, false) AS same_serial, len(list_intersect(a.hosts, b.hosts)) AS shared_hosts
  FROM r a JOIN r b ON a.device_pk < b.device_pk
)
SELECT * FROM pairs WHERE same_name::INT + same_serial::INT + (shared_hosts > 0)::INT >= 2
