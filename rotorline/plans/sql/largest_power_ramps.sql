WITH minutes AS (
    SELECT site_id, turbine_id, time_bucket(INTERVAL 1 MINUTE, ts) AS minute_start,
           avg(power) AS mean
    FROM plausible_readings WHERE site_id IS NOT NULL AND power IS NOT NULL GROUP BY ALL
)
SELECT site_id, month_start,
       row_number() OVER (
           PARTITION BY site_id, month_start ORDER BY abs(change_kw) DESC, minute_start, turbine_id
       )::INTEGER AS ramp_rank,
       turbine_id, minute_start, change_kw
FROM (
    SELECT b.*, date_trunc('month', timezone('UTC', b.minute_start))::DATE AS month_start,
           round((b.mean - a.mean)::DECIMAL(18, 11), 6)::DOUBLE AS change_kw
    FROM minutes a
    JOIN minutes b
      ON b.turbine_id = a.turbine_id AND epoch(b.minute_start) = epoch(a.minute_start) + 60
)
QUALIFY ramp_rank <= 10
