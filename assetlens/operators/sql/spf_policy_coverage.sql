-- ip4 entries of mail policies, with the hosts and addresses inside the blocks that lie in no other block.
WITH policies AS (SELECT dnsrecord_pk, content FROM dns_records WHERE type = 'TXT' AND content LIKE 'v=spf1%'),
tokens AS (
  SELECT DISTINCT dnsrecord_pk, unnest(string_split(content, ' ')) AS token FROM policies
),
parsed AS (
  SELECT dnsrecord_pk, token, string_split(regexp_extract(token, '^ip4:([0-9.]+)', 1), '.')::BIGINT[] AS a,
         coalesce(try_cast(nullif(regexp_extract(token, '/([0-9]+)$', 1), '') AS INT), 32) AS bits
  FROM tokens WHERE regexp_full_match(token, 'ip4:[0-9]{1,3}(\.[0-9]{1,3}){3}(/[0-9]{1,2})?')
),
blocks AS (
  SELECT dnsrecord_pk, token, lo, lo + (1::BIGINT << (32 - bits)) - 1 AS hi FROM (
    SELECT *, (((a[1] * 256 + a[2]) * 256 + a[3]) * 256 + a[4]) >> (32 - bits) << (32 - bits) AS lo
    FROM parsed WHERE list_max(a) <= 255 AND bits <= 32)
),
hosts AS (
  SELECT ((h[1] * 256 + h[2]) * 256 + h[3]) * 256 + h[4] AS ip FROM (
    SELECT string_split(h, '.')::BIGINT[] AS h FROM (SELECT DISTINCT split_part(ip_address, '/', 1) AS h FROM ip_addresses WHERE device_fk IS NOT NULL)
    WHERE regexp_full_match(h, '[0-9]{1,3}(\.[0-9]{1,3}){3}')) WHERE list_max(h) <= 255
),
distinct_blocks AS (SELECT DISTINCT dnsrecord_pk, lo, hi FROM blocks),
counts AS (SELECT lo, hi, count(*) AS n FROM (SELECT DISTINCT lo, hi FROM blocks) JOIN hosts ON ip BETWEEN lo AND hi GROUP BY lo, hi),
outer_blocks AS (
  SELECT * FROM distinct_blocks b WHERE NOT EXISTS (
    SELECT 1 FROM distinct_blocks o WHERE o.dnsrecord_pk = b.dnsrecord_pk AND o.lo <= b.lo AND o.hi >= b.hi AND (o.lo, o.hi) <> (b.lo, b.hi))
),
used AS (SELECT dnsrecord_pk, count(*) AS entries, count(*) FILTER (WHERE n IS NULL) AS unused FROM blocks LEFT JOIN counts USING (lo, hi) GROUP BY dnsrecord_pk),
covered AS (SELECT dnsrecord_pk, sum(coalesce(n, 0)) AS hosts, sum(hi - lo + 1) AS addresses FROM outer_blocks LEFT JOIN counts USING (lo, hi) GROUP BY dnsrecord_pk)
SELECT dnsrecord_pk, coalesce(entries, 0)::BIGINT AS entries, coalesce(unused, 0)::BIGINT AS unused_entries,
       coalesce(hosts, 0)::BIGINT AS hosts, coalesce(addresses, 0)::BIGINT AS addresses
FROM policies LEFT JOIN used USING (dnsrecord_pk) LEFT JOIN covered USING (dnsrecord_pk)
