-- Devices by name, NULL names last.
SELECT device_pk, name FROM devices ORDER BY name ASC NULLS LAST, device_pk
