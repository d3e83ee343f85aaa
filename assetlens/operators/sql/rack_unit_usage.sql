-- Devices and rack units per rack.
WITH rk AS (SELECT * FROM locations WHERE kind = 'rack'),
rm AS (SELECT * FROM locations WHERE kind = 'room'),
hw AS (SELECT * FROM models WHERE model_class = 'hardware')
SELECT rk.location_pk AS rack_pk, rk.name AS rack_name, rk.row_name, rm.name AS room_name,
       count(*) AS devices, coalesce(sum(hw.size_ru), 0) AS rack_units,
       count(*) FILTER (WHERE hw.size_ru IS NULL) AS unsized
FROM devices d
JOIN rk ON rk.location_pk = d.calculated_rack_fk
LEFT JOIN rm ON rm.location_pk = rk.parent_fk
LEFT JOIN hw ON hw.model_pk = d.hardware_fk
GROUP BY rk.location_pk, rk.name, rk.row_name, rm.name
