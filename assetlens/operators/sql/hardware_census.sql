-- Devices and rack units per hardware model.
WITH hw AS (SELECT * FROM models WHERE model_class = 'hardware')
SELECT hw.model_pk, hw.name AS hardware_model, v.name AS manufacturer, count(*) AS devices,
       count(*) * hw.size_ru AS rack_units
FROM devices d
LEFT JOIN hw ON hw.model_pk = d.hardware_fk
LEFT JOIN vendor_catalog v ON v.vendor_pk = hw.vendor_fk
GROUP BY hw.model_pk, hw.name, v.name, hw.size_ru
