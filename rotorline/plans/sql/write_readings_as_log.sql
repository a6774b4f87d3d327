SELECT 14 AS key_count, * EXCLUDE (id, ts),
       strftime(timezone('America/Chicago', ts), '%Y-%m-%d %H:%M:%S') AS timestamp_text
FROM turbine_readings
