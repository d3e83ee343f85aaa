-- Devices whose IPv4 hosts a mail-policy record's ip4 entries cover.
WITH pol AS (
  SELECT dnsrecord_pk, unnest(string_split(content, ' ')) AS tok
  FROM dns_records WHERE type = 'TXT' AND starts_with(content, 'v=spf1')),
ent AS (
  SELECT dnsrecord_pk, regexp_extract(tok, '^ip4:([^/]+)(/([0-9]{1,2}))?$', 1) AS a,
         regexp_extract(tok, '^ip4:([^/]+)(/([0-9]{1,2}))?$', 3) AS l
  FROM pol WHERE regexp_full_match(tok, 'ip4:[^/]+(/[0-9]{1,2})?')),
v4 AS (SELECT '(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])' AS o),
net AS (
  SELECT DISTINCT dnsrecord_pk, CASE WHEN l = '' THEN 32 ELSE CAST(l AS INTEGER) END AS plen,
         CAST(split_part(a, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(a, '.', 2) AS BIGINT) * 65536
         + CAST(split_part(a, '.', 3) AS BIGINT) * 256 + CAST(split_part(a, '.', 4) AS BIGINT) AS addr
  FROM ent, v4 WHERE regexp_full_match(a, o || '\.' || o || '\.' || o || '\.' || o)),
hosts AS (
  SELECT DISTINCT device_fk, host,
         CAST(split_part(host, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(host, '.', 2) AS BIGINT) * 65536
         + CAST(split_part(host, '.', 3) AS BIGINT) * 256 + CAST(split_part(host, '.', 4) AS BIGINT) AS addr
  FROM (SELECT device_fk, split_part(ip_address, '/', 1) AS host FROM ip_addresses WHERE device_fk IS NOT NULL), v4
  WHERE regexp_full_match(host, o || '\.' || o || '\.' || o || '\.' || o))
SELECT n.dnsrecord_pk, h.device_fk, count(DISTINCT h.host) AS hosts
FROM net n JOIN hosts h ON n.plen <= 32 AND (h.addr >> (32 - n.plen)) = (n.addr >> (32 - n.plen))
GROUP BY n.dnsrecord_pk, h.device_fk
