-- The latest readings with null for every value out of range, and their site if in the roster.
SELECT id, site_id, turbine_id, ts,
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
       max(value) FILTER (metric = 'generator_temp') AS generator_temp
FROM latest_readings
LEFT JOIN metric_values USING (id, turbine_id, ts)
LEFT JOIN turbine_roster USING (turbine_id)
GROUP BY ALL
