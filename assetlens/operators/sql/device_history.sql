-- Periods of equal state per device, numbered by running sums over the ordered changes.
WITH moments AS (
  SELECT DISTINCT ON (device_fk, changed_at) * FROM device_changes ORDER BY device_fk, changed_at, change_pk DESC
),
steps AS (
  SELECT *, lag(op) OVER w AS op0,
         (name, service_level, in_service, os_fk, os_version, calculated_rack_fk)::VARCHAR AS state, lag(state) OVER w AS state0
  FROM moments WINDOW w AS (PARTITION BY device_fk ORDER BY changed_at)
),
periods AS (
  SELECT *, sum((op = 'delete' OR op0 IS NULL OR op0 = 'delete' OR state <> state0)::INT) OVER (PARTITION BY device_fk ORDER BY changed_at) AS period
  FROM steps
),
spans AS (
  SELECT device_fk, period, min(changed_at) AS valid_from, any_value(op) AS op, min_by(p, changed_at) AS s FROM periods p GROUP BY device_fk, period
),
closed AS (SELECT *, lead(valid_from) OVER (PARTITION BY device_fk ORDER BY valid_from) AS valid_to FROM spans)
SELECT device_fk, valid_from, valid_to, s.name, s.service_level, s.in_service, s.os_fk, s.os_version, s.calculated_rack_fk
FROM closed WHERE op = 'upsert'
