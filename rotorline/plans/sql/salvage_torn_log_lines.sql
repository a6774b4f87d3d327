SELECT file_id, line_no, fragment_no, turbine_id, nacelle_position, wind_direction,
       ambient_air_temp, bearing_temp, blade_pitch_angle, gearbox_sump_temp, generator_speed,
       hub_speed, power, wind_speed, gear_temp, generator_temp, ts
FROM judged_lines JOIN fragments USING (file_id, line_no) JOIN typed_texts USING (text)
WHERE verdict = 'invalid' AND NOT repaired AND fault IS NULL
  AND turbine_id IS NOT NULL AND ts IS NOT NULL
