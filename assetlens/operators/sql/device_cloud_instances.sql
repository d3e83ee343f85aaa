-- Cloud instances per device with their provider.
SELECT d.device_pk, c.cloudinstance_pk, c.vendor_fk, c.account, v.name AS cloud_service_provider,
       c.service_name, c.instance_id, c.instance_name, c.instance_type, c.status, c.location, c.notes
FROM devices d
LEFT JOIN cloud_instances c ON c.device_fk = d.device_pk
LEFT JOIN vendor_catalog v ON v.vendor_pk = c.vendor_fk
