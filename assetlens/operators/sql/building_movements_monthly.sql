-- The state of every device at the first moment of every month, and how it differs from the month before.
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(changed_at)), date_trunc('month', max(changed_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS moment
  FROM device_changes
),
states AS (
  SELECT moment, device_fk, arg_max(op, (changed_at, change_pk)) AS op,
         arg_max(struct_pack(rack := calculated_rack_fk), (changed_at, change_pk)).rack AS rack
  FROM months JOIN device_changes ON changed_at <= moment
  GROUP BY moment, device_fk
),
placed AS (
  SELECT moment, device_fk, b.location_pk AS building_pk
  FROM states
  LEFT JOIN locations k ON k.location_pk = rack AND k.kind = 'rack'
  LEFT JOIN locations r ON r.location_pk = k.parent_fk AND r.kind = 'room'
  LEFT JOIN locations b ON b.location_pk = r.parent_fk AND b.kind = 'building'
  WHERE op = 'upsert'
),
turns AS (
  SELECT coalesce(a.moment, b.moment - INTERVAL 1 MONTH) AS moment, a.device_fk IS NOT NULL AS was, b.device_fk IS NOT NULL AS is_now,
         a.building_pk AS old, b.building_pk AS new
  FROM placed a FULL JOIN placed b ON a.device_fk = b.device_fk AND b.moment = a.moment + INTERVAL 1 MONTH
),
sides AS (
  SELECT moment, old AS building_pk, 1 AS opening, 0 AS added, 0 AS moved_in, (is_now AND old IS DISTINCT FROM new)::INT AS moved_out,
         (NOT is_now)::INT AS removed, 0 AS closing
  FROM turns WHERE was
  UNION ALL
  SELECT moment, new, 0, (NOT was)::INT, (was AND old IS DISTINCT FROM new)::INT, 0, 0, 1 FROM turns WHERE is_now
)
SELECT moment::DATE AS month, building_pk, name AS building_name, sum(opening)::BIGINT AS opening, sum(added)::BIGINT AS added,
       sum(moved_in)::BIGINT AS moved_in, sum(moved_out)::BIGINT AS moved_out, sum(removed)::BIGINT AS removed, sum(closing)::BIGINT AS closing
FROM sides LEFT JOIN locations ON location_pk = building_pk
WHERE moment >= (SELECT min(moment) FROM months) AND moment < (SELECT max(moment) FROM months)
GROUP BY ALL
