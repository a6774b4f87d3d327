SELECT turbine_id, period_start, metric, count(*) OVER others AS peers, own_mean,
       list_median(list(own_mean) OVER others) AS peer_median,
       round((own_mean - peer_median)::DECIMAL(18, 11), 6)::DOUBLE AS excess
FROM (
    SELECT site_id, turbine_id, time_bucket(INTERVAL 10 MINUTE, ts) AS period_start, metric,
           avg(value) AS own_mean
    FROM metric_values JOIN turbine_roster USING (turbine_id)
    WHERE metric IN ('bearing_temp', 'gearbox_sump_temp', 'gear_temp', 'generator_temp')
    GROUP BY ALL
)
WINDOW others AS (
    PARTITION BY site_id, period_start, metric
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY peers >= 3 AND excess > 8
