-- Room and building derived from the rack's parents, compared with the device's own keys.
WITH rk AS (SELECT * FROM locations WHERE kind = 'rack'),
rm AS (SELECT * FROM locations WHERE kind = 'room'),
bd AS (SELECT * FROM locations WHERE kind = 'building')
SELECT d.device_pk, rk.location_pk AS rack_pk, rm.location_pk AS derived_room_pk,
       bd.location_pk AS derived_building_pk,
       rm.location_pk = d.calculated_room_fk AS room_agrees,
       bd.location_pk = d.calculated_building_fk AS building_agrees
FROM devices d JOIN rk ON rk.location_pk = d.calculated_rack_fk
LEFT JOIN rm ON rm.location_pk = rk.parent_fk
LEFT JOIN bd ON bd.location_pk = rm.parent_fk
