SELECT file_id, line_no, turbine_id, ts,
       CASE WHEN count(stored) > 0 THEN 'differs' ELSE 'absent' END AS status
FROM (SELECT *, [*COLUMNS(* EXCLUDE (file_id, line_no, turbine_id, ts))] AS logged FROM log_events)
LEFT JOIN (
    SELECT turbine_id, ts, [*COLUMNS(* EXCLUDE (id, turbine_id, ts))] AS stored
    FROM turbine_readings
) USING (turbine_id, ts)
WHERE turbine_id IS NOT NULL AND ts IS NOT NULL
GROUP BY file_id, line_no, turbine_id, ts
HAVING bool_and(logged IS DISTINCT FROM stored)
