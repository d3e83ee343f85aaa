-- Orders, lines, devices and costs per normalised cost centre.
WITH o AS (SELECT purchase_pk, upper(regexp_replace(cc_code, '^\s+|\s+$', '', 'g')) AS cost_center, cost, line_items
           FROM purchase_orders),
li AS (SELECT o.cost_center, o.purchase_pk, unnest(o.line_items) AS li FROM o),
per_cc_orders AS (SELECT cost_center, count(*) AS orders, sum(cost) AS header_cost FROM o GROUP BY cost_center),
per_cc_lines AS (SELECT cost_center, count(*) AS lines, sum(li.cost) AS line_cost FROM li GROUP BY cost_center),
per_cc_dev AS (SELECT cost_center, count(DISTINCT k) AS devices
               FROM (SELECT cost_center, unnest(li.device_fks) AS k FROM li) GROUP BY cost_center)
SELECT a.cost_center, a.orders, coalesce(b.lines, 0) AS lines, CAST(b.line_cost AS DECIMAL(28,2)) AS line_cost,
       CAST(a.header_cost AS DECIMAL(28,2)) AS header_cost, coalesce(c.devices, 0) AS devices
FROM per_cc_orders a
LEFT JOIN per_cc_lines b ON b.cost_center IS NOT DISTINCT FROM a.cost_center
LEFT JOIN per_cc_dev c ON c.cost_center IS NOT DISTINCT FROM a.cost_center
