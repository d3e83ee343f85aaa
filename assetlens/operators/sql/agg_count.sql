-- Components per device and kind, replays removed.
SELECT device_fk, kind, count(*) AS n FROM (SELECT DISTINCT * FROM components) c
WHERE device_fk IS NOT NULL GROUP BY device_fk, kind
