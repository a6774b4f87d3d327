SELECT turbine_id, time_bucket(INTERVAL 1 MINUTE, ts) - to_minutes(back) AS window_start,
       count(DISTINCT ts) AS hot_readings, min(ts) AS first_hot_ts, max(generator_temp) AS peak_temp
FROM (SELECT *, unnest(range(5)) AS back FROM timely_events)
JOIN metric_domains ON metric = 'generator_temp'
WHERE generator_temp > 120 AND generator_temp BETWEEN min_value AND max_value
GROUP BY ALL HAVING hot_readings >= 3
