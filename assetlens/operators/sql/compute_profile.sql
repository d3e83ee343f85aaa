-- Total cores, hyperthreading flag and RAM in MB per device.
SELECT device_pk,
       CASE WHEN core_per_cpu IS NULL THEN total_cpus ELSE total_cpus * core_per_cpu END AS total_cores,
       CASE WHEN threads_per_core >= 2 THEN 'YES' ELSE 'NO' END AS hyperthreaded,
       CASE WHEN ram_size_type = 'GB' THEN ram * 1024 ELSE ram END AS ram_mb
FROM devices
