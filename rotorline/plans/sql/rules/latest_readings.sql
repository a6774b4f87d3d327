-- Of the readings that share a turbine and a time, the last to arrive.
SELECT * FROM turbine_readings
WHERE turbine_id IS NOT NULL AND ts IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY turbine_id, ts)
