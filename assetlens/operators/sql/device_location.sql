-- Location names per device, each from its own key.
SELECT d.device_pk, sr.name AS storage_room, b.name AS building_name, r.name AS room_name,
       k.row_name, k.name AS rack_name
FROM devices d
LEFT JOIN (SELECT * FROM locations WHERE kind = 'room') sr ON sr.location_pk = d.storage_room_fk
LEFT JOIN (SELECT * FROM locations WHERE kind = 'building') b ON b.location_pk = d.calculated_building_fk
LEFT JOIN (SELECT * FROM locations WHERE kind = 'room') r ON r.location_pk = d.calculated_room_fk
LEFT JOIN (SELECT * FROM locations WHERE kind = 'rack') k ON k.location_pk = d.calculated_rack_fk
