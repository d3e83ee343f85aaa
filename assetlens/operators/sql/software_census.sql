-- Installations and devices per software title and version.
SELECT name, version, count(*) AS installs, count(DISTINCT device_fk) AS devices
FROM (SELECT DISTINCT * FROM components WHERE kind = 'software') s
GROUP BY name, version
