-- Instances and devices per service name.
SELECT name, count(*) AS instances, count(DISTINCT device_fk) AS devices
FROM (SELECT DISTINCT * FROM components WHERE kind = 'service') s
WHERE name IS NOT NULL GROUP BY name
