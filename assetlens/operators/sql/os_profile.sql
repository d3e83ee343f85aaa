-- OS vendor, category and display name per device.
SELECT d.device_pk, v.name AS os_vendor, o.category_name AS os_category,
       CASE WHEN d.os_version = '' THEN d.os_name
            WHEN d.os_version IS NOT NULL THEN d.os_name || ' - ' || d.os_version
            ELSE d.os_name END AS os_display_name
FROM devices d
LEFT JOIN operating_systems o ON o.os_pk = d.os_fk
LEFT JOIN vendor_catalog v ON v.vendor_pk = o.vendor_fk
