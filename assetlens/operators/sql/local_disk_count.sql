-- Per device: current mounts that are neither network filesystems nor UNC paths.
WITH mounts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mountpoint_pk
      ORDER BY last_edited DESC NULLS LAST, free_capacity DESC NULLS LAST, device_fk DESC NULLS LAST,
               mountpoint DESC NULLS LAST, label DESC NULLS LAST, filesystem DESC NULLS LAST,
               fstype_name DESC NULLS LAST, capacity DESC NULLS LAST) AS rn
    FROM mountpoints) WHERE rn = 1
)
SELECT d.device_pk, count(m.mountpoint_pk) AS n FROM devices d LEFT JOIN mounts m ON m.device_fk = d.device_pk
  AND lower(m.fstype_name) NOT IN ('nfs','nfs4','cifs','smb','smbfs','dfsfuse_dfs','objfs')
  AND NOT starts_with(m.filesystem, '\\')
GROUP BY d.device_pk
