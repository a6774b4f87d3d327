-- The log lines that end up in the table.
SELECT file_id, line_no, turbine_id, nacelle_position, wind_direction, ambient_air_temp,
       bearing_temp, blade_pitch_angle, gearbox_sump_temp, generator_speed, hub_speed, power,
       wind_speed, gear_temp, generator_temp, ts
FROM stripped_lines JOIN typed_texts ON text = stripped
WHERE NOT repaired AND fault IS NULL
