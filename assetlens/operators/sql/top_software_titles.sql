-- The twenty titles on the most devices.
WITH t AS (SELECT name AS title, count(DISTINCT device_fk) AS devices
           FROM (SELECT DISTINCT * FROM components WHERE kind = 'software') s
           WHERE name IS NOT NULL GROUP BY name)
SELECT "rank", title, devices FROM (
  SELECT row_number() OVER (ORDER BY devices DESC, title ASC) AS "rank", title, devices FROM t)
WHERE "rank" <= 20
