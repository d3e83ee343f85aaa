-- Bridged mounts with their family; a missing mount point beside a label belongs to none.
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
)
SELECT mountpoint_pk, device_fk, mountpoint, label,
       CASE WHEN mountpoint = label THEN 'WIN' WHEN label IS NULL OR mountpoint <> label THEN 'NIX' END AS family
FROM bridged
