-- Both storage families with used space.
WITH mounts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mountpoint_pk
      ORDER BY last_edited DESC NULLS LAST, free_capacity DESC NULLS LAST, device_fk DESC NULLS LAST,
               mountpoint DESC NULLS LAST, label DESC NULLS LAST, filesystem DESC NULLS LAST,
               fstype_name DESC NULLS LAST, capacity DESC NULLS LAST) AS rn
    FROM mountpoints) WHERE rn = 1
),
bridged AS (
  SELECT m.mountpoint_pk, r.device_fk, m.mountpoint, m.label, m.filesystem, m.fstype_name,
         m.capacity, m.free_capacity
  FROM mounts m
  JOIN (SELECT DISTINCT * FROM device_resources) r
    ON lower(r.relation) = 'mountpoint' AND r.resource_fk = m.mountpoint_pk
),
win AS (
  SELECT device_fk,
    coalesce(sum(CASE WHEN l THEN capacity // 1024 END), 0)::BIGINT AS local_gb,
    coalesce(sum(CASE WHEN l THEN free_capacity // 1024 END), 0)::BIGINT AS local_free_gb,
    coalesce(sum(CASE WHEN r THEN capacity // 1024 END), 0)::BIGINT AS remote_gb,
    coalesce(sum(CASE WHEN r THEN free_capacity // 1024 END), 0)::BIGINT AS remote_free_gb,
    'WIN' AS mp_type
  FROM (SELECT *, coalesce(contains(mountpoint, ':') AND filesystem IS NULL, false) AS l,
               coalesce(contains(mountpoint, '\\') AND fstype_name IS NOT NULL, false) AS r
        FROM bridged WHERE mountpoint = label AND device_fk IS NOT NULL)
  GROUP BY device_fk HAVING count(*) FILTER (WHERE l) > 0
),
nix AS (
  SELECT device_fk,
    coalesce(sum(CASE WHEN l THEN capacity // 1024 END), 0)::BIGINT AS local_gb,
    coalesce(sum(CASE WHEN l THEN free_capacity // 1024 END), 0)::BIGINT AS local_free_gb,
    coalesce(sum(CASE WHEN r THEN capacity // 1024 END), 0)::BIGINT AS remote_gb,
    coalesce(sum(CASE WHEN r THEN free_capacity // 1024 END), 0)::BIGINT AS remote_free_gb,
    'NIX' AS mp_type
  FROM (SELECT *, coalesce(lower(fstype_name) IN ('ntfs','fat32','vfat','ext2','ext3','ext4','apfs','btrfs','dev','fd','fdescfs','ffs','udf','ufs','xfs','zfs','vmfs') OR fstype_name IS NULL, false) AS l,
               coalesce(lower(fstype_name) IN ('nfs','nfs4','cifs','smb','smbfs','dfsfuse_dfs','objfs'), false) AS r
        FROM (SELECT DISTINCT device_fk, fstype_name, capacity, free_capacity FROM bridged
              WHERE (label IS NULL OR mountpoint <> label) AND device_fk IS NOT NULL))
  GROUP BY device_fk HAVING count(*) FILTER (WHERE l) > 0
),
storage AS (
  SELECT *, local_gb - local_free_gb AS used_gb FROM (SELECT * FROM win UNION ALL SELECT * FROM nix)
)
SELECT * FROM storage
