SELECT turbine_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY turbine_id ORDER BY ts) AS session_no
    FROM (
        SELECT turbine_id, ts,
               epoch(ts) - lag(epoch(ts)) OVER (PARTITION BY turbine_id ORDER BY ts) > 60 AS opens
        FROM timely_events
    )
)
GROUP BY turbine_id, session_no
