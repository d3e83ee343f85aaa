-- Share names per device, sorted, repeats kept.
SELECT device_fk, string_agg(name, ' | ' ORDER BY name) AS network_shares
FROM (SELECT DISTINCT * FROM components) c
WHERE kind = 'share' AND device_fk IS NOT NULL
GROUP BY device_fk
