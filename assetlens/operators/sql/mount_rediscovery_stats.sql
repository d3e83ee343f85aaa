-- Repetition of the raw mount feed per device.
SELECT device_fk, count(*) AS observations, count(DISTINCT mountpoint_pk) AS mounts,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mountpoints m2 WHERE m2.device_fk = m.device_fk)) AS exact_copies,
       count(DISTINCT (mountpoint_pk, last_edited)) - count(DISTINCT mountpoint_pk) AS rediscoveries
FROM mountpoints m WHERE device_fk IS NOT NULL GROUP BY device_fk
