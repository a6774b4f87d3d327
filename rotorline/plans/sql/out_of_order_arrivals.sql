SELECT turbine_id, count(*) AS row_count, count(*) FILTER (lateness > 0) AS late_rows,
       count(*) FILTER (lateness > 600) AS late_over_10min,
       count(*) FILTER (lateness > 86400) AS late_over_day,
       max(lateness) AS max_late_seconds, count(*) FILTER (backward) AS backward_steps
FROM (
    SELECT turbine_id, (max(epoch_us(ts)) OVER w - epoch_us(ts)) / 1e6 AS lateness,
           ts < lag(ts) OVER w AS backward
    FROM turbine_readings WHERE turbine_id IS NOT NULL AND ts IS NOT NULL
    WINDOW w AS (PARTITION BY turbine_id ORDER BY id)
)
GROUP BY turbine_id
