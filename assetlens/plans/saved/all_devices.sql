-- All devices with their discovery counts, storage, addresses, CPUs and enrichments.
-- Spark SQL over the inventory views; chr(92) is a backslash.
WITH
counts AS (
  SELECT device_fk,
         count_if(tag = 'software') AS software, count_if(tag = 'service') AS services,
         count_if(tag = 'appcomp') AS app_components, count_if(tag = 'mount' AND local_disk) AS local_disks,
         count_if(tag = 'mount') AS mounts, count_if(tag = 'ip') AS ip_addresses, count_if(tag = 'part') AS parts
  FROM (
    SELECT device_fk, 'software' AS tag, false AS local_disk FROM software
    UNION ALL SELECT device_fk, 'service', false FROM services
    UNION ALL SELECT device_fk, 'appcomp', false FROM app_components
    UNION ALL SELECT device_fk, 'part', false FROM parts
    UNION ALL SELECT device_fk, 'ip', false FROM ip_addresses
    UNION ALL SELECT device_fk, 'mount',
           coalesce(lower(fstype_name) NOT IN ('nfs', 'nfs4', 'cifs', 'smb', 'smbfs', 'dfsfuse_dfs', 'objfs')
                    AND NOT startswith(filesystem, repeat(chr(92), 2)), false)
    FROM mounts
  ) WHERE device_fk IS NOT NULL
  GROUP BY device_fk
),
shares AS (
  SELECT device_fk, listagg(name, ' | ') WITHIN GROUP (ORDER BY name) AS network_shares
  FROM network_shares WHERE device_fk IS NOT NULL GROUP BY device_fk
),
sources AS (
  SELECT device_fk,
         CASE WHEN size(collect_set(filesystem)) > 0
              THEN array_join(array_sort(collect_set(filesystem)), ' | ') END AS mount_points
  FROM mounts WHERE device_fk IS NOT NULL GROUP BY device_fk
),
bridged AS (
  SELECT r.device_fk, m.mountpoint, m.label, m.filesystem, m.fstype_name, m.capacity, m.free_capacity
  FROM mounts m JOIN resources r ON lower(r.relation) = 'mountpoint' AND r.resource_fk = m.mountpoint_pk
  WHERE r.device_fk IS NOT NULL
),
win AS (
  SELECT device_fk,
         coalesce(sum(CASE WHEN loc THEN capacity div 1024 END), 0) AS local_gb,
         coalesce(sum(CASE WHEN loc THEN free_capacity div 1024 END), 0) AS local_free_gb
  FROM (SELECT *, coalesce(contains(mountpoint, ':') AND filesystem IS NULL, false) AS loc
        FROM bridged WHERE mountpoint = label)
  GROUP BY device_fk HAVING count_if(loc) > 0
),
nix AS (
  SELECT device_fk,
         coalesce(sum(CASE WHEN loc THEN capacity div 1024 END), 0) AS local_gb,
         coalesce(sum(CASE WHEN loc THEN free_capacity div 1024 END), 0) AS local_free_gb
  FROM (SELECT *, coalesce(lower(fstype_name) IN ('ntfs', 'fat32', 'vfat', 'ext2', 'ext3', 'ext4', 'apfs', 'btrfs',
                  'dev', 'fd', 'fdescfs', 'ffs', 'udf', 'ufs', 'xfs', 'zfs', 'vmfs') OR fstype_name IS NULL, false) AS loc
        FROM (SELECT DISTINCT device_fk, fstype_name, capacity, free_capacity FROM bridged
              WHERE label IS NULL OR mountpoint <> label))
  GROUP BY device_fk HAVING count_if(loc) > 0
),
space AS (
  SELECT device_fk, local_gb - local_free_gb AS used_gb, local_gb, local_free_gb
  FROM (SELECT * FROM win UNION ALL SELECT * FROM nix)
),
ip AS (
  SELECT device_fk,
         listagg(ip_text, ' | ') WITHIN GROUP (ORDER BY ip_text) AS ips,
         listagg(label, ' | ') WITHIN GROUP (ORDER BY label) AS labels,
         listagg(fqdn, ' | ') WITHIN GROUP (ORDER BY fqdn) AS dns_records
  FROM (
    SELECT p.device_fk,
           CASE WHEN contains(a.ip_address, '/') THEN a.ip_address
                WHEN contains(a.ip_address, ':') THEN a.ip_address || '/128'
                ELSE a.ip_address || '/32' END AS ip_text,
           a.label, d.name || '.' || d.zone_name AS fqdn
    FROM address_record_pairs p
    JOIN ip_addresses a ON a.ipaddress_pk = p.ipaddress_pk
    JOIN dns_records d ON d.dnsrecord_pk = p.dnsrecord_pk
    WHERE p.device_fk IS NOT NULL AND d.zone_name IS NOT NULL
  ) GROUP BY device_fk
),
cpus AS (
  SELECT device_fk,
         CASE WHEN size(collect_set(model)) > 0 THEN array_join(array_sort(collect_set(model)), ',') END AS cpu_model,
         CASE WHEN size(collect_set(vendor)) > 0 THEN array_join(array_sort(collect_set(vendor)), ',') END AS cpu_manufacturer
  FROM (SELECT p.device_fk, m.name AS model, v.name AS vendor
        FROM parts p
        LEFT JOIN part_models m ON m.model_pk = p.model_fk AND m.type_id = 1
        LEFT JOIN vendors v ON v.vendor_pk = m.vendor_fk
        WHERE p.device_fk IS NOT NULL)
  GROUP BY device_fk
  HAVING cpu_model IS NOT NULL AND cpu_manufacturer IS NOT NULL
),
report AS (
  SELECT DISTINCT
    d.device_pk AS device_pk, d.last_edited AS Last_Discovered, d.name AS Device_Name,
    d.in_service AS `In Service`, d.service_level AS Service_Level, d.type AS Device_Type,
    d.physicalsubtype AS `Device Subtype`, d.virtualsubtype AS Virtual_Subtype, d.serial_no AS Device_Serial,
    d.virtual_host AS `Virtual Host`, d.network_device AS `Network Device`, d.os_architecture AS OS_Arch,
    d.total_cpus AS `CPU Sockets`, d.core_per_cpu AS `Cores Per CPU`, d.cpu_speed AS `CPU Speed`,
    CASE WHEN d.core_per_cpu IS NULL THEN d.total_cpus ELSE d.total_cpus * d.core_per_cpu END AS `Total Cores`,
    CASE WHEN d.threads_per_core >= 2 THEN 'YES' ELSE 'NO' END AS Hyperthreaded,
    CASE WHEN d.ram_size_type = 'GB' THEN d.ram * 1024 ELSE d.ram END AS RAM,
    osv.name AS `OS Vendor`, o.category_name AS `OS Category`,
    CASE WHEN d.os_version = '' THEN d.os_name
         WHEN d.os_version IS NOT NULL THEN d.os_name || ' - ' || d.os_version
         ELSE d.os_name END AS `OS Name`,
    d.os_version AS `OS Version`, d.os_version_no AS `OS Version Number`,
    l.eol AS `OS_End of Life`, l.eos AS `OS_End of Support`,
    hv.name AS Manufacturer, h.name AS `Hardware Model`, d.asset_no AS `Asset Number`,
    coalesce(c.software, 0) AS `Software Discovered`, coalesce(c.services, 0) AS `Services Discovered`,
    coalesce(c.app_components, 0) AS `Application Components Discovered`,
    coalesce(c.local_disks, 0) AS `Local Disk Count`, coalesce(c.mounts, 0) AS `Mounts Discovered`,
    coalesce(c.ip_addresses, 0) AS `IP Addresses Discovered`, coalesce(c.parts, 0) AS `Parts Discovered`,
    d.bios_version AS `BIOS Version`, d.bios_revision AS `BIOS Revision`, d.bios_release_date AS `BIOS Release Date`,
    sr.name AS `Storage Room`, b.name AS `Building Name`, rm.name AS `Room Name`, rk.row_name AS `Row Name`,
    rk.name AS `Rack Name`, h.size_ru AS `Size (RU)`, s.network_shares AS network_shares,
    mp.mount_points AS mount_points,
    ci.vendor_fk AS vendor_fk, ci.account AS account, cv.name AS `Cloud Service Provider`,
    ci.service_name AS `Cloud Service Name`, ci.instance_id AS `Cloud Instance ID`,
    ci.instance_name AS `Cloud Instance Name`, ci.instance_type AS `Cloud Instance Type`,
    ci.status AS `Cloud Instance Status`, ci.location AS `Cloud Location`, ci.notes AS `Cloud Notes`,
    po.po_date AS `PO Date`, po.po_cost AS `PO Cost`, po.line_cost AS `Line Item Cost`,
    po.order_no AS `Order Number`, po.cc_code AS `Cost Center`, po.cc_description AS `Cost Center Description`,
    ip.ips AS all_listener_device_ips, ip.labels AS all_labels, ip.dns_records AS `DNS Records`,
    sp.used_gb AS `Used Space`, sp.local_gb AS `Total Space`, sp.local_free_gb AS `Total Free Space`,
    cp.cpu_model AS `CPU Model`, cp.cpu_manufacturer AS `CPU Manufacturer`
  FROM device d
  LEFT JOIN counts c ON c.device_fk = d.device_pk
  LEFT JOIN os o ON o.os_pk = d.os_fk
  LEFT JOIN vendors osv ON osv.vendor_pk = o.vendor_fk
  LEFT JOIN lifecycle l ON l.os_pk = d.os_fk AND l.version = d.os_version
  LEFT JOIN hardware h ON h.model_pk = d.hardware_fk
  LEFT JOIN vendors hv ON hv.vendor_pk = h.vendor_fk
  LEFT JOIN rooms sr ON sr.location_pk = d.storage_room_fk
  LEFT JOIN buildings b ON b.location_pk = d.calculated_building_fk
  LEFT JOIN rooms rm ON rm.location_pk = d.calculated_room_fk
  LEFT JOIN racks rk ON rk.location_pk = d.calculated_rack_fk
  LEFT JOIN shares s ON s.device_fk = d.device_pk
  LEFT JOIN sources mp ON mp.device_fk = d.device_pk
  LEFT JOIN cloud_instances ci ON ci.device_fk = d.device_pk
  LEFT JOIN vendors cv ON cv.vendor_pk = ci.vendor_fk
  LEFT JOIN (SELECT ld.device_fk, li.po_date, li.po_cost, li.line_cost, li.order_no, li.cc_code, li.cc_description
             FROM line_item_devices ld JOIN purchase_line_items li ON li.purchaselineitem_pk = ld.purchaselineitem_pk
            ) po ON po.device_fk = d.device_pk
  LEFT JOIN ip ON ip.device_fk = d.device_pk
  LEFT JOIN space sp ON sp.device_fk = d.device_pk
  LEFT JOIN cpus cp ON cp.device_fk = d.device_pk
)
SELECT * FROM report ORDER BY Device_Name ASC NULLS LAST, device_pk ASC
