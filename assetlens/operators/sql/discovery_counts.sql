-- Per device: counts of de-replayed components by kind, current mounts, local disks and IP rows.
WITH comp AS (SELECT DISTINCT * FROM components),
mounts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mountpoint_pk
      ORDER BY last_edited DESC NULLS LAST, free_capacity DESC NULLS LAST, device_fk DESC NULLS LAST,
               mountpoint DESC NULLS LAST, label DESC NULLS LAST, filesystem DESC NULLS LAST,
               fstype_name DESC NULLS LAST, capacity DESC NULLS LAST) AS rn
    FROM mountpoints) WHERE rn = 1
)
SELECT d.device_pk,
  (SELECT count(*) FROM comp c WHERE c.device_fk = d.device_pk AND c.kind = 'software') AS software,
  (SELECT count(*) FROM comp c WHERE c.device_fk = d.device_pk AND c.kind = 'service') AS services,
  (SELECT count(*) FROM comp c WHERE c.device_fk = d.device_pk AND c.kind = 'appcomp') AS app_components,
  (SELECT count(*) FROM mounts m WHERE m.device_fk = d.device_pk
     AND lower(m.fstype_name) NOT IN ('nfs','nfs4','cifs','smb','smbfs','dfsfuse_dfs','objfs')
     AND NOT starts_with(m.filesystem, '\\')) AS local_disks,
  (SELECT count(*) FROM mounts m WHERE m.device_fk = d.device_pk) AS mounts,
  (SELECT count(*) FROM ip_addresses i WHERE i.device_fk = d.device_pk) AS ip_addresses,
  (SELECT count(*) FROM comp c WHERE c.device_fk = d.device_pk AND c.kind = 'part') AS parts
FROM devices d
