-- Hardware model, manufacturer and height per device.
SELECT d.device_pk, v.name AS manufacturer, m.name AS hardware_model, m.size_ru
FROM devices d
LEFT JOIN (SELECT * FROM models WHERE model_class = 'hardware') m ON m.model_pk = d.hardware_fk
LEFT JOIN vendor_catalog v ON v.vendor_pk = m.vendor_fk
