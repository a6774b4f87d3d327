SELECT turbine_id, period_start, metric, value_count,
       CASE WHEN NOT is_angle THEN mean
            WHEN sqrt(east * east + north * north) >= 1e-6
            THEN round((degrees(atan2(east, north)) + 360) % 360, 9) % 360 END AS mean_value,
       CASE WHEN NOT is_angle THEN low END AS min_seen,
       CASE WHEN NOT is_angle THEN high END AS max_seen,
       CASE WHEN NOT is_angle THEN deviation END AS stddev_value
FROM (
    SELECT turbine_id, time_bucket(INTERVAL 10 MINUTE, ts) AS period_start, metric,
           metric IN ('nacelle_position', 'wind_direction') AS is_angle, count(*) AS value_count,
           avg(value) AS mean, min(value) AS low, max(value) AS high,
           stddev_samp(value) AS deviation,
           avg(sin(radians(value))) AS east, avg(cos(radians(value))) AS north
    FROM metric_values GROUP BY ALL
)
