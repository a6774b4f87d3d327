SELECT *,
       rank() OVER (PARTITION BY month_start ORDER BY round(performance, 6))::INTEGER AS worst_rank
FROM (
    SELECT date_trunc('month', timezone('UTC', ts))::DATE AS month_start, turbine_id,
           count(*) AS readings, avg(power) AS actual_mean, avg(expected) AS expected_mean,
           avg(power) / avg(expected) AS performance
    FROM (
        SELECT *, median(power) OVER (PARTITION BY wind_bin) AS expected
        FROM binned_readings WHERE site_id IS NOT NULL
    )
    GROUP BY ALL
)
