SELECT month_start, ['turbine', 'site', NULL, 'fleet'][grouping(site_id, turbine_id) + 1] AS scope,
       site_id, turbine_id, count(DISTINCT turbine_id) AS turbines, count(*) AS periods,
       avg(mean) AS mean_power, max(mean) AS peak_power, avg(mean) / 1500 AS capacity_factor
FROM (
    SELECT site_id, turbine_id, date_trunc('month', timezone('UTC', ts))::DATE AS month_start,
           time_bucket(INTERVAL 10 MINUTE, ts) AS period_start, avg(power) AS mean
    FROM plausible_readings WHERE site_id IS NOT NULL AND power IS NOT NULL GROUP BY ALL
)
GROUP BY month_start, ROLLUP (site_id, turbine_id)
