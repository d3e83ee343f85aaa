-- Least-squares trend of free space per mount and the time it reaches zero.
WITH obs AS (
  SELECT mountpoint_pk, last_edited, avg(free_capacity) AS free
  FROM mountpoints WHERE free_capacity IS NOT NULL AND last_edited IS NOT NULL
  GROUP BY mountpoint_pk, last_edited),
fit AS (
  SELECT mountpoint_pk, count(*) AS observations,
         regr_slope(free, epoch_us(last_edited) / 86400000000.0) AS slope,
         arg_max(free, last_edited) AS latest_free, max(last_edited) AS latest
  FROM obs GROUP BY mountpoint_pk HAVING count(*) >= 2),
proj AS (
  SELECT *, floor(epoch_us(latest) / 1000000.0 + latest_free / (-slope) * 86400) AS full_s FROM fit)
SELECT mountpoint_pk, observations, slope AS slope_mb_per_day, latest_free AS latest_free_mb,
       CASE WHEN slope < 0 AND full_s <= 253402300799
            THEN make_timestamp(CAST(full_s AS BIGINT) * 1000000) END AS full_at
FROM proj
