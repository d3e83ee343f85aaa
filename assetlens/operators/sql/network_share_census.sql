-- Shares and devices per share name, with hidden administrative shares flagged.
SELECT name, count(*) AS shares, count(DISTINCT device_fk) AS devices, ends_with(name, '$') AS hidden
FROM (SELECT DISTINCT * FROM components WHERE kind = 'share') s
WHERE name IS NOT NULL GROUP BY name
