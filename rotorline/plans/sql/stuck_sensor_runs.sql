SELECT turbine_id, metric, min(ts) AS run_start, max(ts) AS run_end, count(*) AS readings,
       min(value) AS stuck_value
FROM (
    SELECT *, sum(coalesce(opens, true)::INTEGER) OVER (PARTITION BY turbine_id, metric ORDER BY ts)
                  AS run_no
    FROM (
        SELECT *, value <> lag(value) OVER w
                  OR epoch_us(ts) - lag(epoch_us(ts)) OVER w > 60e6 AS opens
        FROM metric_values WHERE metric <> 'hub_speed'
        WINDOW w AS (PARTITION BY turbine_id, metric ORDER BY ts)
    )
)
GROUP BY turbine_id, metric, run_no
HAVING readings >= 10 AND epoch_us(run_end) - epoch_us(run_start) >= 60e6
