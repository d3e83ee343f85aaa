-- Instances and devices per provider and normalised status.
WITH c AS (SELECT vendor_fk, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status_key, device_fk
           FROM cloud_instances)
SELECT c.vendor_fk, c.status_key, v.name AS provider, count(*) AS instances, count(DISTINCT c.device_fk) AS devices
FROM c LEFT JOIN vendor_catalog v ON v.vendor_pk = c.vendor_fk
GROUP BY c.vendor_fk, c.status_key, v.name
