-- Distinct CPU models and their vendors per device.
WITH p AS (SELECT DISTINCT * FROM components WHERE kind = 'part' AND device_fk IS NOT NULL),
m AS (SELECT model_pk, name, vendor_fk FROM models WHERE model_class = 'part' AND type_id = 1),
j AS (SELECT p.device_fk, m.name AS model, v.name AS vendor
      FROM p LEFT JOIN m ON m.model_pk = p.model_fk LEFT JOIN vendor_catalog v ON v.vendor_pk = m.vendor_fk)
SELECT device_fk, string_agg(DISTINCT model, ',' ORDER BY model) AS cpu_model,
       string_agg(DISTINCT vendor, ',' ORDER BY vendor) AS cpu_manufacturer
FROM j GROUP BY device_fk
HAVING string_agg(DISTINCT model, ',' ORDER BY model) IS NOT NULL
   AND string_agg(DISTINCT vendor, ',' ORDER BY vendor) IS NOT NULL
