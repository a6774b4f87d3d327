WITH used AS (SELECT * FROM latest_readings SEMI JOIN turbine_roster USING (turbine_id))
SELECT snapshot_ts, g.turbine_id, ts AS reading_ts, power, wind_speed, generator_temp,
       coalesce(epoch_us(snapshot_ts) - epoch_us(ts) > 60e6, true) AS stale
FROM (
    SELECT *, unnest((SELECT list(turbine_id) FROM turbine_roster)) AS turbine_id
    FROM (SELECT DISTINCT to_timestamp((floor(epoch(ts) / 600) + 1) * 600) AS snapshot_ts FROM used)
) g
ASOF LEFT JOIN used ON used.turbine_id = g.turbine_id AND ts < snapshot_ts
