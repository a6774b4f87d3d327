-- The in-range values of the latest readings, one row per reading and metric.
SELECT id, turbine_id, ts, metric, value
FROM (SELECT * FROM latest_readings)
UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (id, turbine_id, ts))))
JOIN metric_domains USING (metric)
WHERE value BETWEEN min_value AND max_value
