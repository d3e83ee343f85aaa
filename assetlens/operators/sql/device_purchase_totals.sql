-- Lines, orders, line cost and order dates per device key named by purchase lines.
WITH li AS (SELECT purchase_pk, po_date, unnest(line_items) AS li FROM purchase_orders),
links AS (SELECT DISTINCT purchase_pk, po_date, li.purchaselineitem_pk AS line_pk, li.cost AS cost,
                 unnest(li.device_fks) AS device_fk FROM li),
l2 AS (SELECT * FROM links WHERE device_fk IS NOT NULL)
SELECT device_fk, count(DISTINCT line_pk) AS lines, count(DISTINCT purchase_pk) AS orders,
       CAST(sum(cost) AS DECIMAL(28,2)) AS line_cost, min(po_date) AS first_po_date, max(po_date) AS last_po_date,
       device_fk IN (SELECT device_pk FROM devices) AS known_device
FROM l2 GROUP BY device_fk
