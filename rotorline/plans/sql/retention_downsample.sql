SELECT turbine_id, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
       CASE WHEN ts < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'archive' ELSE 'raw' END AS tier,
       count(*) AS row_count, count(kw) AS power_count, min(kw) AS power_min, max(kw) AS power_max,
       avg(kw) AS power_mean
FROM (
    SELECT *, CASE WHEN power BETWEEN min_value AND max_value THEN power END AS kw
    FROM turbine_readings JOIN metric_domains ON metric = 'power'
)
GROUP BY ALL
