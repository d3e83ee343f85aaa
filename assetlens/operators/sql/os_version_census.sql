-- Devices per (os_fk, os_version) with in-service devices and lifecycle coverage.
WITH l AS (SELECT DISTINCT os_pk, e.version AS version
           FROM (SELECT os_pk, unnest(lifecycle) AS e FROM operating_systems)),
g AS (SELECT os_fk, os_version, count(*) AS devices, count(*) FILTER (WHERE in_service) AS in_service
      FROM devices GROUP BY os_fk, os_version)
SELECT g.os_fk, g.os_version, g.devices, g.in_service, l.os_pk IS NOT NULL AS lifecycle_known
FROM g LEFT JOIN l ON l.os_pk = g.os_fk AND l.version = g.os_version
