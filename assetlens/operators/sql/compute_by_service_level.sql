-- Compute totals per service level.
WITH p AS (SELECT service_level,
                  CASE WHEN core_per_cpu IS NULL THEN total_cpus ELSE total_cpus * core_per_cpu END AS tc,
                  CASE WHEN threads_per_core >= 2 THEN 'YES' ELSE 'NO' END AS ht,
                  CASE WHEN ram_size_type = 'GB' THEN ram * 1024 ELSE ram END AS rm
           FROM devices)
SELECT service_level, count(*) AS devices, sum(tc) AS total_cores, sum(rm) AS ram_mb,
       count(*) FILTER (WHERE ht = 'YES') AS hyperthreaded
FROM p GROUP BY service_level
