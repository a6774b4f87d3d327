SELECT turbine_id, to_timestamp(tick * 10) AS grid_ts, t = t0 AS observed, p0 AS power_held,
       CASE WHEN t = t0 THEN p0 ELSE p0 + (p1 - p0) * (t - t0) / (t1 - t0) END AS power_linear
FROM (
    SELECT *, tick * 10000000 AS t
    FROM (SELECT *, t0 // 10000000 + unnest(range(32)) AS tick FROM power_spans)
)
WHERE t = t0 OR t > t0 AND t < t1 AND t1 - t0 <= 300e6
