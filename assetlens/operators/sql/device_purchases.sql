-- Purchase lines linked to each device, one row per link.
WITH li AS (SELECT purchase_pk, po_date, cost AS po_cost, order_no, cc_code, cc_description,
                   unnest(line_items) AS li FROM purchase_orders),
links AS (SELECT purchase_pk, po_date, po_cost, order_no, cc_code, cc_description,
                 li.purchaselineitem_pk AS purchaselineitem_pk, li.cost AS line_item_cost,
                 unnest(li.device_fks) AS device_fk FROM li)
SELECT d.device_pk, l.purchase_pk, l.purchaselineitem_pk, l.po_date, l.po_cost, l.line_item_cost,
       l.order_no, l.cc_code AS cost_center, l.cc_description AS cost_center_description
FROM devices d LEFT JOIN links l ON l.device_fk = d.device_pk
