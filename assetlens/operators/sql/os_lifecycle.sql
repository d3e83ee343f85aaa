-- End-of-life and end-of-support dates per device and exact OS version.
WITH l AS (SELECT os_pk, e.version AS version, e.eol AS eol, e.eos AS eos
           FROM (SELECT os_pk, unnest(lifecycle) AS e FROM operating_systems))
SELECT d.device_pk, l.eol, l.eos
FROM devices d LEFT JOIN l ON l.os_pk = d.os_fk AND l.version = d.os_version
