-- Devices and CPU parts per CPU model name.
WITH p AS (SELECT DISTINCT * FROM components WHERE kind = 'part'),
m AS (SELECT * FROM models WHERE model_class = 'part' AND type_id = 1 AND name IS NOT NULL)
SELECT m.name AS cpu_model, count(DISTINCT p.device_fk) AS devices, count(*) AS parts
FROM p JOIN m ON m.model_pk = p.model_fk GROUP BY m.name
