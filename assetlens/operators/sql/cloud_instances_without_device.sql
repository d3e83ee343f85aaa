-- Cloud instances with no device key or an unknown one.
SELECT cloudinstance_pk, instance_id, vendor_fk, status, device_fk,
       CASE WHEN device_fk IS NULL THEN 'no_device' ELSE 'unknown_device' END AS reason
FROM cloud_instances
WHERE device_fk IS NULL OR device_fk NOT IN (SELECT device_pk FROM devices)
