SELECT turbine_id, metric, ts, value AS metric_value, count(*) OVER w AS history_count,
       avg(value) OVER w AS history_mean,
       (value - history_mean) / stddev_samp(value) OVER w AS z_score
FROM metric_values
WHERE metric IN ('bearing_temp', 'gearbox_sump_temp', 'gear_temp', 'generator_temp')
WINDOW w AS (
    PARTITION BY turbine_id, metric ORDER BY epoch_us(ts)
    RANGE BETWEEN 600000000 PRECEDING AND 1 PRECEDING)
QUALIFY history_count >= 20 AND stddev_samp(value) OVER w >= 0.1 AND abs(z_score) > 5
