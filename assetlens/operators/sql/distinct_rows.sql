-- The resource bridge without repeated rows.
SELECT DISTINCT * FROM device_resources
