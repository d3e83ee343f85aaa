-- Device names shared by two or more devices, ignoring case and surrounding white space.
WITH k AS (SELECT device_pk, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name_key FROM devices)
SELECT name_key, count(*) AS devices, list_sort(list(device_pk)) AS device_pks
FROM k WHERE name_key IS NOT NULL AND name_key <> '' GROUP BY name_key HAVING count(*) >= 2
