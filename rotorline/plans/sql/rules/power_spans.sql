-- Each in-range power reading with the next one of its turbine; times are in microseconds.
SELECT turbine_id, epoch_us(ts) AS t0, lead(epoch_us(ts)) OVER w AS t1,
       power AS p0, lead(power) OVER w AS p1
FROM plausible_readings WHERE power IS NOT NULL
WINDOW w AS (PARTITION BY turbine_id ORDER BY ts)
