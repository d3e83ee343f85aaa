-- Remote filesystem sources and their consumers.
WITH mounts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mountpoint_pk
      ORDER BY last_edited DESC NULLS LAST, free_capacity DESC NULLS LAST, device_fk DESC NULLS LAST,
               mountpoint DESC NULLS LAST, label DESC NULLS LAST, filesystem DESC NULLS LAST,
               fstype_name DESC NULLS LAST, capacity DESC NULLS LAST) AS rn
    FROM mountpoints) WHERE rn = 1
)
SELECT filesystem, count(*) AS mounts, count(DISTINCT device_fk) AS devices, sum(capacity)::BIGINT AS capacity_mb FROM mounts
WHERE filesystem IS NOT NULL AND (coalesce(lower(fstype_name) IN ('nfs','nfs4','cifs','smb','smbfs','dfsfuse_dfs','objfs'), false) OR starts_with(filesystem, '\\'))
GROUP BY filesystem
