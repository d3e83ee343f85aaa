-- Devices whose building, room or rack key resolves to no location of that kind.
WITH f AS (
  SELECT device_pk,
    coalesce(calculated_building_fk IN (SELECT location_pk FROM locations WHERE kind = 'building'), false) AS building_ok,
    coalesce(calculated_room_fk IN (SELECT location_pk FROM locations WHERE kind = 'room'), false) AS room_ok,
    coalesce(calculated_rack_fk IN (SELECT location_pk FROM locations WHERE kind = 'rack'), false) AS rack_ok
  FROM devices)
SELECT * FROM f WHERE NOT (building_ok AND room_ok AND rack_ok)
