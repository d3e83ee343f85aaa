-- The exported cloud instances read back equal the table.
SELECT cloudinstance_pk, device_fk, vendor_fk, account, service_name, instance_id, instance_name,
       instance_type, status, location, notes
FROM cloud_instances
