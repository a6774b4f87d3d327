SELECT partition_no, msg_offset, turbine_id, nacelle_position, wind_direction, ambient_air_temp,
       bearing_temp, blade_pitch_angle, gearbox_sump_temp, generator_speed, hub_speed, power,
       wind_speed, gear_temp, generator_temp, ts
FROM (
    SELECT partition_no, msg_offset, regexp_replace(text, '^\x{FEFF}', '') AS text
    FROM judged_messages WHERE reason IS NOT NULL
)
JOIN typed_texts USING (text)
WHERE repaired AND fault IS NULL
