SELECT turbine_id, ts, versions, first_id, last_id,
       string_agg(metric, ',' ORDER BY metric) AS differing
FROM (
    SELECT turbine_id, ts, metric, count(*) AS versions, min(id) AS first_id, max(id) AS last_id
    FROM turbine_readings
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (id, turbine_id, ts))))
    WHERE turbine_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY turbine_id, ts, metric
    HAVING count(DISTINCT [value]) > 1
)
GROUP BY turbine_id, ts, versions, first_id, last_id
