SELECT turbine_id, DATE '1970-01-01' + day::INTEGER AS event_day,
       sum(b - a) / 1e6 AS covered_seconds,
       sum((p0 + (p1 - p0) * ((a - t0) + (b - t0)) / 2 / (t1 - t0)) * (b - a)) / 3600e6
           AS energy_kwh,
       energy_kwh / (1500 * covered_seconds / 3600) AS capacity_factor
FROM (
    SELECT *, greatest(t0, day * 86400000000) AS a, least(t1, (day + 1) * 86400000000) AS b
    FROM (
        SELECT *, floor(t0 / 86400e6)::BIGINT + unnest([0, 1]) AS day
        FROM power_spans WHERE t1 - t0 <= 60e6
    )
)
WHERE a < b GROUP BY turbine_id, day
