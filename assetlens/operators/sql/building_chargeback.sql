-- Costs of purchase lines split in whole cents over their devices and charged to the devices' buildings.
WITH lines AS (
  SELECT li.purchaselineitem_pk AS line, (li.cost * 100)::BIGINT AS cents,
         list_distinct(list_filter(coalesce(li.device_fks, []), lambda d: d IS NOT NULL)) AS devs
  FROM (SELECT unnest(line_items) AS li FROM purchase_orders) WHERE li.cost IS NOT NULL
),
split AS (
  SELECT line, cents, len(devs) AS n, unnest(devs) AS device FROM lines
),
shares AS (
  SELECT device, floor(cents / n)::BIGINT + (row_number() OVER (PARTITION BY line ORDER BY device) <= cents - n * floor(cents / n))::INT AS cents FROM split
  UNION ALL SELECT NULL, cents FROM lines WHERE len(devs) = 0
)
SELECT b.location_pk AS building_pk, b.name AS building_name, count(DISTINCT device) AS devices, (sum(s.cents) / 100)::DECIMAL(28,2) AS cost
FROM shares s LEFT JOIN devices d ON d.device_pk = s.device
LEFT JOIN locations b ON b.location_pk = d.calculated_building_fk AND b.kind = 'building'
GROUP BY ALL
