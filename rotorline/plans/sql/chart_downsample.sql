SELECT turbine_id, ts, power,
       row_number() OVER (hour ORDER BY ts) = 1 AS is_first,
       row_number() OVER (hour ORDER BY ts DESC) = 1 AS is_last,
       row_number() OVER (hour ORDER BY power, ts) = 1 AS is_min,
       row_number() OVER (hour ORDER BY power DESC, ts) = 1 AS is_max
FROM plausible_readings WHERE power IS NOT NULL
WINDOW hour AS (PARTITION BY turbine_id, time_bucket(INTERVAL 1 HOUR, ts))
QUALIFY is_first OR is_last OR is_min OR is_max
