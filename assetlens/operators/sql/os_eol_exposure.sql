-- Devices per OS and version with lifecycle data, and whether support ended by 2026-07-01.
WITH l AS (SELECT os_pk, e.version AS version, e.eol AS eol, e.eos AS eos
           FROM (SELECT os_pk, unnest(lifecycle) AS e FROM operating_systems)),
m AS (SELECT d.device_pk, d.os_fk, d.os_version, l.eol, l.eos
      FROM devices d JOIN l ON l.os_pk = d.os_fk AND l.version = d.os_version),
g AS (SELECT os_fk, os_version, count(DISTINCT device_pk) AS devices, min(eol) AS eol, min(eos) AS eos
      FROM m GROUP BY os_fk, os_version)
SELECT g.os_fk, g.os_version, o.name AS os_name, g.devices, g.eol, g.eos,
       g.eol < DATE '2026-07-01' AS past_eol, g.eos < DATE '2026-07-01' AS past_eos
FROM g LEFT JOIN operating_systems o ON o.os_pk = g.os_fk
