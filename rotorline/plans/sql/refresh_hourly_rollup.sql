SELECT turbine_id, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS readings,
       avg(power) FILTER (power BETWEEN low['power'] AND high['power']) AS power_mean,
       max(power) FILTER (power BETWEEN low['power'] AND high['power']) AS power_max,
       avg(wind_speed) FILTER (wind_speed BETWEEN low['wind_speed'] AND high['wind_speed'])
           AS wind_speed_mean,
       CASE WHEN bool_and(stored) THEN 'same' WHEN bool_or(stored) THEN 'changed' ELSE 'new' END
           AS status
FROM (
    SELECT * EXCLUDE (id, partition_no, msg_offset, broker_ts), count(id) > 0 AS stored
    FROM (SELECT * FROM turbine_readings UNION ALL BY NAME SELECT * FROM topic_events)
    WHERE turbine_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
JOIN bounds ON true
GROUP BY turbine_id, hour_start
