SELECT turbine_id, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(*) AS events,
       avg(power) FILTER (power_ok) AS power_mean, min(power) FILTER (power_ok) AS power_min,
       max(power) FILTER (power_ok) AS power_max,
       avg(wind_speed) FILTER (wind_ok) AS wind_speed_mean
FROM (
    SELECT *, power BETWEEN low['power'] AND high['power'] AS power_ok,
           wind_speed BETWEEN low['wind_speed'] AND high['wind_speed'] AS wind_ok
    FROM timely_events JOIN bounds ON true
)
GROUP BY ALL
