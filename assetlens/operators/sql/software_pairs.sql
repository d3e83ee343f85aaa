-- Title pairs installed together on at least 1% of devices with software.
WITH s AS (SELECT DISTINCT device_fk, name
           FROM (SELECT DISTINCT * FROM components WHERE kind = 'software') c
           WHERE device_fk IS NOT NULL AND name IS NOT NULL),
n AS (SELECT count(DISTINCT device_fk) AS n FROM s),
t AS (SELECT name, count(*) AS holders FROM s GROUP BY name),
p AS (SELECT a.name AS title_a, b.name AS title_b, count(*) AS devices
      FROM s a JOIN s b ON a.device_fk = b.device_fk AND a.name < b.name GROUP BY 1, 2)
SELECT p.title_a, p.title_b, p.devices, p.devices / n.n AS support,
       p.devices / ta.holders AS conf_a_b, p.devices / tb.holders AS conf_b_a
FROM p CROSS JOIN n JOIN t ta ON ta.name = p.title_a JOIN t tb ON tb.name = p.title_b
WHERE p.devices >= ceil(0.01 * n.n)
