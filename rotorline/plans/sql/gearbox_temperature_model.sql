WITH kept AS (
    SELECT turbine_id, date_trunc('month', timezone('UTC', ts))::DATE AS month_start,
           month_start < DATE '2025-07-01' AS is_training,
           gearbox_sump_temp AS y, power AS p, ambient_air_temp AS a
    FROM plausible_readings WHERE y + p + a IS NOT NULL
), models AS (
    SELECT turbine_id,
           (corr(y, p) - corr(y, a) * corr(p, a)) / (1 - corr(p, a) ^ 2) * stddev(y) / stddev(p)
               AS per_kw,
           (corr(y, a) - corr(y, p) * corr(p, a)) / (1 - corr(p, a) ^ 2) * stddev(y) / stddev(a)
               AS per_degree,
           avg(y) - per_kw * avg(p) - per_degree * avg(a) AS intercept
    FROM kept WHERE is_training GROUP BY turbine_id
    HAVING count(*) >= 20 AND min(p) < max(p) AND min(a) < max(a) AND corr(p, a) ^ 2 <= 0.9999
)
SELECT turbine_id, month_start, is_training, count(*) AS readings, avg(y) AS actual_mean,
       avg(expected) AS expected_mean, round(sqrt(avg((y - expected) ^ 2)), 9) AS rmse
FROM (
    SELECT *, intercept + per_kw * p + per_degree * a AS expected
    FROM kept JOIN models USING (turbine_id)
)
GROUP BY ALL
