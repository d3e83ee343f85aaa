-- Every part with its CPU model name, NULL for other parts.
SELECT p.component_pk, p.device_fk, p.model_fk, m.name AS cpu_model
FROM (SELECT DISTINCT * FROM components WHERE kind = 'part') p
LEFT JOIN models m ON m.model_pk = p.model_fk AND m.model_class = 'part' AND m.type_id = 1
