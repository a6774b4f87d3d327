-- The messages that the loader accepts.
SELECT partition_no, msg_offset, broker_ts, turbine_id, nacelle_position, wind_direction,
       ambient_air_temp, bearing_temp, blade_pitch_angle, gearbox_sump_temp, generator_speed,
       hub_speed, power, wind_speed, gear_temp, generator_temp, ts
FROM judged_messages WHERE reason IS NULL
