-- Purchase lines naming no device or only unknown device keys.
WITH li AS (SELECT purchase_pk, order_no, unnest(line_items) AS li FROM purchase_orders),
l AS (SELECT li.purchaselineitem_pk AS purchaselineitem_pk, purchase_pk, order_no, li.cost AS cost,
             li.device_fks AS fks FROM li)
SELECT purchaselineitem_pk, purchase_pk, order_no, cost,
       CASE WHEN fks IS NULL OR len(fks) = 0 THEN 'no_devices' ELSE 'unknown_devices' END AS reason
FROM l
WHERE fks IS NULL OR len(fks) = 0
   OR NOT EXISTS (SELECT 1 FROM (SELECT unnest(fks) AS k) u JOIN devices d ON d.device_pk = u.k)
