-- Devices not discovered in the 180 days before 2026-12-31, or never.
SELECT device_pk, name, last_edited,
       CAST(floor((epoch_us(TIMESTAMP '2026-12-31 00:00:00') - epoch_us(last_edited)) / 86400000000.0) AS BIGINT) AS days_since
FROM devices
WHERE last_edited IS NULL OR last_edited < TIMESTAMP '2026-12-31 00:00:00' - INTERVAL 180 DAY
