WITH kept AS (
    SELECT site_id, o.turbine_id, r.* EXCLUDE (turbine_id)
    FROM turbine_readings r
    JOIN turbine_roster o
      ON lower(trim(r.turbine_id, ' ')) = lower(trim(o.turbine_id, ' '))
     AND regexp_replace(r.turbine_id, '[ -~]', '', 'g')
         = regexp_replace(o.turbine_id, '[ -~]', '', 'g')
    WHERE ts IS NOT NULL
    QUALIFY o.turbine_id = min(o.turbine_id) OVER (PARTITION BY id)
        AND id = max(id) OVER (PARTITION BY o.turbine_id, ts)
)
SELECT id, site_id, turbine_id,
       max(value) FILTER (metric = 'nacelle_position') AS nacelle_position,
       max(value) FILTER (metric = 'wind_direction') AS wind_direction,
       max(value) FILTER (metric = 'ambient_air_temp') AS ambient_air_temp,
       max(value) FILTER (metric = 'bearing_temp') AS bearing_temp,
       max(value) FILTER (metric = 'blade_pitch_angle') AS blade_pitch_angle,
       max(value) FILTER (metric = 'gearbox_sump_temp') AS gearbox_sump_temp,
       max(value) FILTER (metric = 'generator_speed') AS generator_speed,
       max(value) FILTER (metric = 'hub_speed') AS hub_speed,
       max(value) FILTER (metric = 'power') AS power,
       max(value) FILTER (metric = 'wind_speed') AS wind_speed,
       max(value) FILTER (metric = 'gear_temp') AS gear_temp,
       max(value) FILTER (metric = 'generator_temp') AS generator_temp,
       ts, (count(stored) - count(value))::INTEGER AS masked_count
FROM (
    SELECT *, CASE WHEN stored BETWEEN min_value AND max_value THEN stored END AS value
    FROM (SELECT * FROM kept)
    UNPIVOT INCLUDE NULLS (stored FOR metric IN (COLUMNS(* EXCLUDE (id, site_id, turbine_id, ts))))
    JOIN metric_domains USING (metric)
)
GROUP BY id, site_id, turbine_id, ts
