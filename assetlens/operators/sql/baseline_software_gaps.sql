-- Titles that at least 90 % of the scanned devices of an operating system have and a device lacks.
WITH sw AS (
  SELECT DISTINCT d.device_pk, d.os_fk, c.name AS title FROM components c JOIN devices d ON d.device_pk = c.device_fk
  WHERE c.kind = 'software' AND c.name IS NOT NULL AND d.os_fk IS NOT NULL
),
peers AS (SELECT os_fk, count(DISTINCT device_pk) AS peers FROM sw GROUP BY os_fk),
base AS (
  SELECT os_fk, title, peers, count(*) AS peers_with_title FROM sw JOIN peers USING (os_fk)
  GROUP BY os_fk, title, peers HAVING 10 * count(*) >= 9 * peers
)
SELECT p.device_pk, p.os_fk, b.title, b.peers, b.peers_with_title
FROM (SELECT DISTINCT device_pk, os_fk FROM sw) p JOIN base b USING (os_fk)
WHERE NOT EXISTS (SELECT 1 FROM sw WHERE sw.device_pk = p.device_pk AND sw.title = b.title)
