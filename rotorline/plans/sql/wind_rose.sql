SELECT *, readings / sum(readings) OVER (PARTITION BY site_id) AS site_share
FROM (
    SELECT site_id, floor((wind_direction + 11.25) / 22.5)::INTEGER % 16 AS sector,
           floor(wind_speed / 5)::INTEGER * 5 AS speed_from, count(*) AS readings
    FROM plausible_readings
    WHERE site_id IS NOT NULL AND wind_direction IS NOT NULL AND wind_speed IS NOT NULL
    GROUP BY ALL
)
