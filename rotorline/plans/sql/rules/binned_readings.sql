-- Readings with wind speed and power in range, and the nearest multiple of 0.5 m/s.
SELECT site_id, turbine_id, ts, wind_speed, power, floor(wind_speed * 2 + 0.5) / 2 AS wind_bin
FROM plausible_readings WHERE wind_speed IS NOT NULL AND power IS NOT NULL
