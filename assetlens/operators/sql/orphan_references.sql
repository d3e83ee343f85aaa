-- Foreign keys pointing at no parent row, per reference.
WITH refs AS (
  SELECT 'devices.os_fk' AS child, 'operating_systems' AS parent, os_fk AS k,
         os_fk IN (SELECT os_pk FROM operating_systems) AS hit FROM devices
  UNION ALL SELECT 'devices.hardware_fk', 'models (class hardware)', hardware_fk,
         hardware_fk IN (SELECT model_pk FROM models WHERE model_class = 'hardware') FROM devices
  UNION ALL SELECT 'devices.storage_room_fk', 'locations (kind room)', storage_room_fk,
         storage_room_fk IN (SELECT location_pk FROM locations WHERE kind = 'room') FROM devices
  UNION ALL SELECT 'devices.calculated_room_fk', 'locations (kind room)', calculated_room_fk,
         calculated_room_fk IN (SELECT location_pk FROM locations WHERE kind = 'room') FROM devices
  UNION ALL SELECT 'devices.calculated_rack_fk', 'locations (kind rack)', calculated_rack_fk,
         calculated_rack_fk IN (SELECT location_pk FROM locations WHERE kind = 'rack') FROM devices
  UNION ALL SELECT 'devices.calculated_building_fk', 'locations (kind building)', calculated_building_fk,
         calculated_building_fk IN (SELECT location_pk FROM locations WHERE kind = 'building') FROM devices
  UNION ALL SELECT 'models.vendor_fk', 'vendor_catalog', vendor_fk,
         vendor_fk IN (SELECT vendor_pk FROM vendor_catalog) FROM models
  UNION ALL SELECT 'operating_systems.vendor_fk', 'vendor_catalog', vendor_fk,
         vendor_fk IN (SELECT vendor_pk FROM vendor_catalog) FROM operating_systems
  UNION ALL SELECT 'cloud_instances.vendor_fk', 'vendor_catalog', vendor_fk,
         vendor_fk IN (SELECT vendor_pk FROM vendor_catalog) FROM cloud_instances
  UNION ALL SELECT 'mountpoints.device_fk', 'devices', device_fk,
         device_fk IN (SELECT device_pk FROM devices) FROM mountpoints
  UNION ALL SELECT 'ip_addresses.device_fk', 'devices', device_fk,
         device_fk IN (SELECT device_pk FROM devices) FROM ip_addresses
  UNION ALL SELECT 'components.device_fk', 'devices', device_fk,
         device_fk IN (SELECT device_pk FROM devices) FROM components
  UNION ALL SELECT 'cloud_instances.device_fk', 'devices', device_fk,
         device_fk IN (SELECT device_pk FROM devices) FROM cloud_instances
  UNION ALL SELECT 'device_resources.device_fk', 'devices', device_fk,
         device_fk IN (SELECT device_pk FROM devices) FROM device_resources
  UNION ALL SELECT 'purchase_orders.line_items.device_fks', 'devices', k,
         k IN (SELECT device_pk FROM devices)
    FROM (SELECT unnest(li.device_fks) AS k FROM (SELECT unnest(line_items) AS li FROM purchase_orders))
  UNION ALL SELECT 'components.model_fk', 'models (class part)', model_fk,
         model_fk IN (SELECT model_pk FROM models WHERE model_class = 'part') FROM components
  UNION ALL SELECT 'locations.parent_fk', 'locations', parent_fk,
         parent_fk IN (SELECT location_pk FROM locations) FROM locations
  UNION ALL SELECT 'dns_records.dnszone_fk', 'zones', dnszone_fk,
         dnszone_fk IN (SELECT dnszone_fk FROM dns_records WHERE zone_name IS NOT NULL) FROM dns_records
)
SELECT child, parent, count(k) AS checked, count(k) FILTER (WHERE NOT hit) AS orphans,
       count(DISTINCT k) FILTER (WHERE NOT hit) AS orphan_keys
FROM refs GROUP BY child, parent
