-- Serial numbers shared by two or more devices, ignoring case and surrounding white space.
WITH k AS (SELECT device_pk, upper(regexp_replace(serial_no, '^\s+|\s+$', '', 'g')) AS serial FROM devices)
SELECT serial, count(*) AS devices, list_sort(list(device_pk)) AS device_pks
FROM k WHERE serial IS NOT NULL AND serial <> '' GROUP BY serial HAVING count(*) >= 2
