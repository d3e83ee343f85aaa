-- Devices with more than one local disk.
SELECT * FROM (
SELECT d.device_pk, coalesce(n.n, 0) AS n FROM devices d LEFT JOIN (
  SELECT device_fk, count(*) AS n FROM (
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY mountpoint_pk
        ORDER BY last_edited DESC NULLS LAST, free_capacity DESC NULLS LAST, device_fk DESC NULLS LAST,
                 mountpoint DESC NULLS LAST, label DESC NULLS LAST, filesystem DESC NULLS LAST,
                 fstype_name DESC NULLS LAST, capacity DESC NULLS LAST) AS rn
      FROM mountpoints) WHERE rn = 1)
  WHERE device_fk IS NOT NULL
    AND lower(fstype_name) NOT IN ('nfs', 'nfs4', 'cifs', 'smb', 'smbfs', 'dfsfuse_dfs', 'objfs')
    AND NOT starts_with(filesystem, '\\')
  GROUP BY device_fk) n ON n.device_fk = d.device_pk
) WHERE n > 1
