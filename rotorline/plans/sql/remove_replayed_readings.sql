SELECT min(id) AS id, * EXCLUDE (id), count(*) AS copies
FROM turbine_readings WHERE turbine_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT *, 1 FROM turbine_readings WHERE turbine_id IS NULL OR ts IS NULL
